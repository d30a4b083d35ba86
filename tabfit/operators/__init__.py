"""DataFrame-in, DataFrame-out building blocks.

- ``cleaning``   projections, casts, marker and incomplete-row removal, text
  record parsing, label binarization.
- ``profiling``  counts, column summaries, missing-value profiles, first rows.
- ``splitting``  keyed (repeatable) and seeded random train/test splits.
- ``features``   vector assembly and frequency-ordered label dictionaries.
- ``models``     MLlib fits, scoring and model reports as tables.
- ``metrics``    classification, regression and clustering metrics.
"""
