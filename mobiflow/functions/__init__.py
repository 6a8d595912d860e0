"""Column expressions used by the ingest and the reports."""

from mobiflow.functions.codes import (
    code_label,
    code_tail,
    institution_city,
    institution_key,
    language,
    well_formed_country,
)
from mobiflow.functions.rounding import round_half_down
from mobiflow.functions.stay import (
    classify_period,
    destination,
    extended,
    flag_extension,
    grant_amount,
    period,
    resolve_stay,
    start_date,
    stay_length,
)
from mobiflow.functions.typing import (
    code_value,
    date_bad,
    date_value,
    decimal_bad,
    decimal_value,
    flag_value,
    integer_bad,
    integer_value,
    present_count,
    text_value,
)

__all__ = [
    "code_label",
    "code_tail",
    "institution_city",
    "institution_key",
    "language",
    "well_formed_country",
    "round_half_down",
    "classify_period",
    "destination",
    "extended",
    "flag_extension",
    "grant_amount",
    "period",
    "resolve_stay",
    "start_date",
    "stay_length",
    "code_value",
    "date_bad",
    "date_value",
    "decimal_bad",
    "decimal_value",
    "flag_value",
    "integer_bad",
    "integer_value",
    "present_count",
    "text_value",
]
