"""End-to-end jobs, one module per table family.

- ``workflows``   generic clean / split / fit / report jobs over any table.
- ``passengers``  survival models, cleaning and profiling of passenger records.
- ``biopsies``    tumour records from raw intake lines; malignancy models.
- ``houses``      house price regressions, price dictionary, summaries.
- ``flowers``     multiclass species models on exact species text.
- ``clustering``  k-means over points and stored embeddings.
- ``orders``      per-order features from line items; order value model.
- ``streams``     intake-line parsing and passenger scoring as streams.

Every job is a function of ``(spark, base_dir)`` returning a DataFrame.
"""
