"""SQL fragments shared by the reference queries (DuckDB dialect).

The reference queries state, in plain SQL over the same tables, what some
jobs must return; the test suite runs them in DuckDB and compares.
"""

# Trimmed text read as a plain decimal number, else null (mirrors
# ``tabfit.functions.decimal_text_to_double``).
PADDING = "' ' || chr(9) || chr(13) || chr(10)"
DECIMAL = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def decimal_number(expr: str) -> str:
    text = f"trim({expr}, {PADDING})"
    return f"(CASE WHEN regexp_full_match({text}, {DECIMAL}) THEN TRY_CAST({text} AS DOUBLE) END)"


def key_fraction(key: str, seed: int = 5043) -> str:
    """md5-based number in [0, 1) of a key (mirrors ``tabfit.functions.key_fraction``)."""
    return (
        f"(CAST('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT)"
        " / 4294967296.0)"
    )


def present(cols: list[str], floating: tuple[str, ...] = ()) -> str:
    """SQL test that none of ``cols`` is null and none of ``floating`` is NaN."""
    parts = [f"{c} IS NOT NULL" for c in cols]
    parts += [f"NOT isnan({c})" for c in floating]
    return "(" + " AND ".join(parts) + ")"
