"""Column names and types of the exchange table."""

from pyspark.sql import types as T

# The 17 record fields in delivery-file order, under the names used here.
FIELDS = [
    "home_institution",
    "country_of_home_institution",
    "age",
    "gender",
    "study_level",
    "mobility_type",
    "host_institution",
    "country_of_host_institution",
    "country_of_work_placement",
    "length_study_period",
    "length_work_placement",
    "study_start_date",
    "placement_start_date",
    "taught_host_lang",
    "language_taught",
    "study_grant",
    "placement_grant",
]

# The header line of a delivery file, one name per field above, in the same order.
HEADER_NAMES = [
    "HOMEINSTITUTION",
    "COUNTRYOFHOMEINSTITUTION",
    "AGE",
    "GENDER",
    "LEVELSTUDY",
    "MOBILITYTYPE",
    "HOSTINSTITUTION",
    "COUNTRYOFHOSTINSTITUTION",
    "COUNTRYOFWORKPLACEMENT",
    "LENGTHSTUDYPERIOD",
    "LENGTHWORKPLACEMENT",
    "STUDYSTARTDATE",
    "PLACEMENTSTARTDATE",
    "TAUGHTHOSTLANG",
    "LANGUAGETAUGHT",
    "STUDYGRANT",
    "PLACEMENTGRANT",
]

HEADER_LINE = ";".join(HEADER_NAMES)

TEXT_FIELDS = [
    "home_institution",
    "country_of_home_institution",
    "host_institution",
    "country_of_host_institution",
    "country_of_work_placement",
    "language_taught",
]
CODE_FIELDS = ["gender", "study_level", "mobility_type"]
INTEGER_FIELDS = ["age"]
DECIMAL_FIELDS = ["length_study_period", "length_work_placement", "study_grant", "placement_grant"]
DATE_FIELDS = ["study_start_date", "placement_start_date"]
FLAG_FIELDS = ["taught_host_lang"]

# Allowed one-letter codes of the enumerated fields.
CODE_DOMAINS = {
    "gender": ["F", "M"],
    "study_level": ["1", "2", "S"],
    "mobility_type": ["S", "P", "C"],
}

# Readable names of the codes above.
CODE_LABELS = {
    "gender": {"F": "FEMALE", "M": "MALE"},
    "study_level": {"1": "FIRST", "2": "SECOND", "S": "SUPERIOR"},
    "mobility_type": {"S": "STUDY", "P": "PLACEMENT", "C": "OTHER"},
}

PROVENANCE = ["source_file", "line_no", "received_at"]

_TYPES = {
    **{c: T.StringType() for c in TEXT_FIELDS + CODE_FIELDS},
    "age": T.IntegerType(),
    **{c: T.DoubleType() for c in DECIMAL_FIELDS},
    **{c: T.DateType() for c in DATE_FIELDS},
    "taught_host_lang": T.BooleanType(),
}

FIELD_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in FIELDS])

PROVENANCE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Typed exchange table: provenance plus the 17 typed fields.
EXCHANGE_SCHEMA = T.StructType(PROVENANCE_SCHEMA.fields + FIELD_SCHEMA.fields)
EXCHANGE_COLUMNS = [f.name for f in EXCHANGE_SCHEMA.fields]

# Split delivery records: provenance plus the 17 fields as raw text.
RAW_RECORD_SCHEMA = T.StructType(
    PROVENANCE_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in FIELDS]
)

# Unsplit legacy lines.
RAW_LINE_SCHEMA = T.StructType(
    PROVENANCE_SCHEMA.fields + [T.StructField("line", T.StringType())]
)

REJECT_REASONS = ["width", "number", "date"]
MIN_FIELDS = 7
