"""riskframe: Spark-native preparation and analysis of card-fraud datasets.

The package turns raw transaction, chargeback and blacklist uploads into a
cleaned, labelled, split and masked modelling dataset, and produces entity
risk profiles, fraud reports, batch comparisons and data-quality gates.

Layout:

* ``riskframe.functions`` -- Column -> Column building blocks (parsing,
  normalisation, verdict markers, masking).
* ``riskframe.operators`` -- DataFrame -> DataFrame operators, one module per
  stage of the job.
* ``riskframe.sources`` -- readers and writers for uploads and deliverables.
* ``riskframe.plans`` -- whole jobs that read a folder of raw tables and chain
  the operators; each is a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
