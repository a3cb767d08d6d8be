"""Display helpers for phases and labels used by the dashboard reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clinical phases in display order; PHASE1..PHASE4 rank 0..3.
PHASE_ORDER = ["PHASE1", "PHASE2", "PHASE3", "PHASE4"]
UNKNOWN_PHASE = "Unknown"
UNKNOWN_RANK = 4
OTHER_RANK = 5


def normalize_phase(phase: Column) -> Column:
    """Null, 'NA' and '' become 'Unknown'; any other value is kept as written."""
    return F.when(phase.isNull() | phase.isin("NA", ""), F.lit(UNKNOWN_PHASE)).otherwise(phase)


def phase_order(phase: Column) -> Column:
    """Sort rank of a normalised phase: PHASE1-4 are 0-3, Unknown 4, anything else 5."""
    ranks = F.create_map(*[x for i, p in enumerate(PHASE_ORDER) for x in (F.lit(p), F.lit(i))])
    return (
        F.when(phase == UNKNOWN_PHASE, F.lit(UNKNOWN_RANK))
        .otherwise(F.coalesce(F.try_element_at(ranks, phase), F.lit(OTHER_RANK)))
        .cast("int")
    )


def concat_label(study_type: Column, phase: Column) -> Column:
    """'<study type> / <phase>'; null when either part is null."""
    return F.concat(study_type, F.lit(" / "), phase)
