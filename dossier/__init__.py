"""dossier: relational feature engineering and tabular risk modelling on Spark.

The package collapses one-to-many history tables into one row per entity,
makes that table model-ready, and trains, evaluates and applies a binary
classifier with Spark ML.  Every operator is a ``DataFrame -> DataFrame``
function that takes column names as arguments; the credit pipeline in
``dossier.plans`` is the only place that knows concrete column names.

Subpackages:

* ``functions``  - column expressions (missing values, safe ratios, hashing)
* ``sources``    - table readers and writers, staging of raw tables
* ``operators``  - aggregates, latest-row selection, joins, encoding,
                   scaling, sampling, metrics and the classifier
* ``plans``      - the credit-default jobs built from the operators
* ``streaming``  - incremental versions of the history blocks
"""

__version__ = "0.1.0"
