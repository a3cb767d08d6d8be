"""Fixed schemas of every table the engine reads or writes.

Nothing is inferred from data: every read passes one of these schemas.
"""

from pyspark.sql import types as T

RAW_STUDIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nct_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("content_hash", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_STUDIES.fields]

INGEST_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("max_studies", T.IntegerType()),
        T.StructField("max_pages", T.IntegerType()),
        T.StructField("triggered_by", T.StringType()),
    ]
)

LANDED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("page_token", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

CODE_LISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

HISTORY_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("nct_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

TABLES = {
    "raw_studies": RAW_STUDIES,
    "ingest_runs": INGEST_RUNS,
    "landed_pages": LANDED_PAGES,
    "page_retries": LANDED_PAGES,
    "code_lists": CODE_LISTS,
    "history_requests": HISTORY_REQUESTS,
}

# A landed page: the study documents stay JSON text, so unknown fields survive.
# It is read as a list of a page and a mark, see sources/landing.py.
PAGE_ENVELOPES = "array<struct<studies: array<string>, nextPageToken: string, mark: string>>"
PAGE_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}

# Study-document paths under protocolSection that the staging sets read.
# Numbers are read as their text and cast afterwards, so a count written as
# "12.5" or 12.5 is treated alike.
STUDY_FIELDS = {
    "nct_id": ("identificationModule", "nctId"),
    "brief_title": ("identificationModule", "briefTitle"),
    "official_title": ("identificationModule", "officialTitle"),
    "study_type": ("designModule", "studyType"),
    "overall_status": ("statusModule", "overallStatus"),
    "phases": ("designModule", "phases"),
    "enrollment_count": ("designModule", "enrollmentInfo", "count"),
    "start_date": ("statusModule", "startDateStruct", "date"),
    "completion_date": ("statusModule", "primaryCompletionDateStruct", "date"),
    "sponsor_name": ("sponsorCollaboratorsModule", "leadSponsor", "name"),
    "sponsor_class": ("sponsorCollaboratorsModule", "leadSponsor", "class"),
    "brief_summary": ("descriptionModule", "briefSummary"),
    "last_update": ("statusModule", "lastUpdatePostDateStruct", "date"),
    "conditions": ("conditionsModule", "conditions"),
    "interventions": ("armsInterventionsModule", "interventions"),
    "locations": ("contactsLocationsModule", "locations"),
}

# Leaves that are lists; list elements of objects are kept as JSON text and
# parsed one by one, so a stray scalar element does not blank its neighbours.
LIST_FIELDS = {"phases", "conditions", "interventions", "locations"}

INTERVENTION_ELEMENT = "type string, name string"
LOCATION_ELEMENT = (
    "facility string, city string, state string, country string, "
    "geoPoint struct<lat: string, lon: string>"
)

STG_STUDIES_COLUMNS = [
    "nct_id",
    "brief_title",
    "official_title",
    "study_type",
    "overall_status",
    "phase",
    "enrollment_count",
    "start_date",
    "completion_date",
    "sponsor_name",
    "sponsor_class",
    "brief_summary",
    "source",
    "ingested_at",
]


def document_schema(fields):
    """A from_json schema that holds only the given STUDY_FIELDS keys.

    Narrow schemas keep the parse from materialising unused text such as
    multi-kilobyte summaries.
    """
    tree = {}
    for name in fields:
        path = STUDY_FIELDS[name]
        node = tree
        for part in path[:-1]:
            node = node.setdefault(part, {})
        node[path[-1]] = name

    def build(node):
        out = []
        for key, sub in node.items():
            if isinstance(sub, dict):
                out.append(T.StructField(key, build(sub)))
            elif sub in LIST_FIELDS:
                out.append(T.StructField(key, T.ArrayType(T.StringType())))
            else:
                out.append(T.StructField(key, T.StringType()))
        return T.StructType(out)

    return T.StructType([T.StructField("protocolSection", build(tree))])
