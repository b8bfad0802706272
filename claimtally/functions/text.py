"""Text normalisation for comparing labels that differ only in case, spacing or Unicode form."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim, when
from pyspark.sql.types import StringType

# Normalised repair states. Open states still need work; closed states are terminal.
OPEN_STATES = ("received", "awaiting spares", "on bench")
CLOSED_STATES = ("repaired", "swapped", "declined", "refunded")
UNKNOWN_STATE = "unknown"


def repair_state(status: Column) -> Column:
    """Map a repair status to a known state, ignoring case and extra spaces. Return null if unrecognised."""
    state = lower(_normalise_spaces(status))
    return when(state.isin(*OPEN_STATES, *CLOSED_STATES), state)


def _normalise_spaces(label: Column) -> Column:
    return trim(regexp_replace(label, " +", " "))


@pandas_udf(StringType())
def _to_nfc_lowercase(labels: pd.Series) -> pd.Series:
    return labels.str.normalize("NFC").str.lower()


def normal_form(label: Column) -> Column:
    """Normalise a label to lowercase Unicode NFC, trimming it and collapsing repeated spaces.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct labels only.
    """
    return _normalise_spaces(_to_nfc_lowercase(label))
