"""Typed, decoded and deduplicated report, drug and reaction rows.

Each function is a single projection (plus one aggregation for the
deduplicating ones) over the raw staged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions import cleaning as C
from vigilant.schemas import (
    DRUG_GRAIN,
    DRUG_TIEBREAK,
    FACT_EVENT_COLUMNS,
    FACT_EVENT_REACTION_COLUMNS,
)

FLAG_SOURCES = {
    "serious": "serious",
    "seriousness_death": "seriousnessdeath",
    "seriousness_hospitalization": "seriousnesshospitalization",
    "seriousness_life_threatening": "seriousnesslifethreatening",
    "seriousness_disabling": "seriousnessdisabling",
    "seriousness_congenital_anomaly": "seriousnesscongenitalanomali",
    "seriousness_other": "seriousnessother",
}


def report_columns(id_col=None):
    """The 14 typed report-fact columns computed from the raw leaves."""
    id_expr = C.parse_report_id(F.col("safetyreportid")) if id_col is None else F.col(id_col)
    cols = {
        "id": id_expr,
        "transmission_date": C.parse_date("transmissiondate"),
        "receive_date": C.parse_date("receivedate"),
        **{name: C.decode_flag(src) for name, src in FLAG_SOURCES.items()},
        "patient_onset_age": C.parse_lenient_float("patientonsetage"),
        "patient_onset_age_unit": C.decode_age_unit("patientonsetageunit"),
        "patient_sex": C.decode_sex("patientsex"),
        "patient_weight": C.parse_lenient_float("patientweight"),
    }
    return [cols[name].alias(name) for name in FACT_EVENT_COLUMNS]


def clean_reports(raw: DataFrame, keep=()) -> DataFrame:
    """Typed and decoded report rows, one per input row (no deduplication)."""
    return raw.select(*report_columns(), *keep)


def drug_columns():
    """Cleaned drug columns (names not yet keyed) from the raw drug leaves."""
    return [
        C.normalize_product("medicinalproduct").alias("medicinal_product"),
        C.normalize_substance("activesubstancename").alias("active_substance"),
        C.decode_drug_role("drugcharacterization").alias("drug_role"),
        C.parse_partial_date("drugstartdate").alias("drug_start_date"),
        C.parse_partial_date("drugenddate").alias("drug_end_date"),
        C.parse_lenient_float("drugstructuredosagenumb").alias("dosage"),
        C.decode_dose_unit("drugstructuredosageunit").alias("dosage_unit"),
        C.parse_lenient_float("drugcumulativedosagenumb").alias("cumulative_dosage"),
        C.decode_dose_unit("drugcumulativedosageunit").alias("cumulative_dosage_unit"),
    ]


def clean_drug_rows(raw_drugs: DataFrame, event_id: str = "event_id", keep=()) -> DataFrame:
    """Cleaned, decoded drug rows; ``event_id`` must already be present."""
    return raw_drugs.select(F.col(event_id).alias("event_id"), *drug_columns(), *keep)


def dedupe_drugs(drugs: DataFrame, grain: list[str] = DRUG_GRAIN) -> DataFrame:
    """One row per drug grain (NULLs equal), keeping the least tie-break values, NULLs last.

    A grouped minimum over (is-null, value) pairs expresses "least, NULLs
    last" and aggregates partially on the map side.
    """
    order = []
    for name in DRUG_TIEBREAK:
        order += [F.col(name).isNull().alias(f"{name}_missing"), F.col(name)]
    columns = [c for c in drugs.columns if c in (*grain, *DRUG_TIEBREAK)]
    return (drugs.groupBy(*grain)
            .agg(F.min(F.struct(*order)).alias("_keep"))
            .select(*grain, *[F.col(f"_keep.{n}").alias(n) for n in DRUG_TIEBREAK])
            .select(*columns))


def clean_reaction_rows(raw_reactions: DataFrame, event_id: str = "event_id", keep=()) -> DataFrame:
    return raw_reactions.select(
        F.col(event_id).alias("event_id"),
        C.normalize_reaction("reactionmeddrapt").alias("reaction_name"),
        C.decode_outcome("reactionoutcome").alias("reaction_outcome"),
        *keep,
    )


def dedupe_reactions(reactions: DataFrame, within=()) -> DataFrame:
    """One row per (event, term), NULL terms together, keeping the alphabetically first outcome.

    The outcome label is never NULL and is the only other column, so a
    grouped minimum is the same as taking the first row in label order.
    """
    return (reactions.groupBy("event_id", "reaction_name", *within)
            .agg(F.min("reaction_outcome").alias("reaction_outcome"))
            .select(*FACT_EVENT_REACTION_COLUMNS, *within))
