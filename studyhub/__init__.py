"""studyhub: a Spark-native store and analytics engine for study-registry documents.

Landed page files of study documents are parsed, fingerprinted by content and
appended to an append-only raw store that keeps every version of a study.
The store is flattened into four staging sets (studies, conditions,
interventions, locations) and summarised by analytics and dashboard reports.
Everything is expressed as DataFrame / SQL / Structured Streaming plans.
"""

__version__ = "0.1.0"
