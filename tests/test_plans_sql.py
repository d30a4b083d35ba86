"""Jobs with an exactly stated result, compared with reference SQL in DuckDB."""

import os

import pytest

from tabfit.plans import biopsies, flowers, houses, passengers
from tests.reference import assert_same

CASES = [
    (biopsies.scores_as_double, biopsies.BIOPSY_SCORES_AS_DOUBLE_SQL),
    (biopsies.without_marker_rows, biopsies.BIOPSIES_WITHOUT_MARKER_ROWS_SQL),
    (biopsies.malignancy_label, biopsies.BIOPSY_MALIGNANCY_LABEL_SQL),
    (biopsies.parsed_lines, biopsies.PARSED_INTAKE_LINES_SQL),
    (passengers.drop_fare_markers, passengers.PASSENGERS_WITHOUT_FARE_MARKERS_SQL),
    (passengers.complete_rows, passengers.PASSENGER_COMPLETE_ROWS_SQL),
    (passengers.complete_rows_counts, passengers.PASSENGER_COMPLETE_ROW_COUNTS_SQL),
    (passengers.cleaning_counts, passengers.PASSENGER_CLEANING_COUNTS_SQL),
    (passengers.chosen_columns, passengers.PASSENGER_CHOSEN_COLUMNS_SQL),
    (passengers.without_redundant_columns, passengers.PASSENGERS_WITHOUT_REDUNDANT_COLUMNS_SQL),
    (passengers.fare_as_number, passengers.PASSENGER_FARE_AS_NUMBER_SQL),
    (passengers.missing_values, passengers.PASSENGER_MISSING_PROFILE_SQL),
    (passengers.cached_scan, passengers.PASSENGER_CACHED_SCAN_COUNTS_SQL),
    (passengers.shared_view, passengers.PASSENGERS_SHARED_VIEW_SQL),
    (passengers.split_by_key, passengers.PASSENGER_KEYED_SPLIT_SQL),
    (passengers.feature_arrays, passengers.PASSENGER_FEATURE_ARRAYS_SQL),
    (passengers.label_dictionary, passengers.PASSENGER_LABEL_DICTIONARY_SQL),
    (passengers.latest_records, passengers.PASSENGER_LATEST_RECORDS_SQL),
    (passengers.survival_by_group, passengers.PASSENGER_SURVIVAL_BY_GROUP_SQL),
    (houses.first_sales, houses.FIRST_HOUSE_SALES_SQL),
    (houses.describe_sales, houses.HOUSE_SALES_SUMMARY_SQL),
    (houses.price_dictionary, houses.PRICE_DICTIONARY_SQL),
    (flowers.species_dictionary, flowers.SPECIES_DICTIONARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert_same(job(spark, folder), folder, sql)
