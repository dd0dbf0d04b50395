"""vigil: drug-safety report analytics on Apache Spark.

Turns quarterly adverse-event extracts (DEMO, DRUG, REAC, OUTC) into one
labelled row per report, extracts structured fields from free-text clinical
notes, builds leakage-free features, trains and tunes severity classifiers
with Spark ML, and evaluates stored or fresh class probabilities as tables.

Subpackages:
    sources    reading extracts and writing result tables
    functions  Column -> Column building blocks (parsing, cleaning, note rules)
    operators  DataFrame -> DataFrame operators (reports, sampling, features,
               metrics, selection, models, notes)
    plans      end-to-end jobs that take a session and a folder of tables
    streaming  incremental and streaming maintenance of the reports table
"""

__version__ = "0.1.0"
