"""Declared schemas: the landed page layout and the star-schema tables.

Every leaf of a page is read as text. Declaring the schema (instead of
inferring it per batch) makes a field that is absent from a whole batch read
as NULL rather than break the plan, makes JSON numbers arrive as their text,
and lets the JSON reader skip every field the warehouse does not use.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Report leaves, in the order the staging tables list them.
REPORT_FIELDS = [
    "safetyreportid",
    "transmissiondate",
    "receivedate",
    "serious",
    "seriousnessdeath",
    "seriousnesshospitalization",
    "seriousnesslifethreatening",
    "seriousnessdisabling",
    "seriousnesscongenitalanomali",
    "seriousnessother",
]
PATIENT_FIELDS = ["patientonsetage", "patientonsetageunit", "patientsex", "patientweight"]

# Drug leaves; the substance name sits one struct deeper in the page.
DRUG_FIELDS = [
    "medicinalproduct",
    "activesubstancename",
    "drugcharacterization",
    "drugstartdate",
    "drugenddate",
    "drugstructuredosagenumb",
    "drugstructuredosageunit",
    "drugcumulativedosagenumb",
    "drugcumulativedosageunit",
]
REACTION_FIELDS = ["reactionmeddrapt", "reactionoutcome"]

DRUG_STRUCT = T.StructType(
    [T.StructField("medicinalproduct", S),
     T.StructField("activesubstance", T.StructType([T.StructField("activesubstancename", S)]))]
    + [T.StructField(name, S) for name in DRUG_FIELDS[2:]]
)
REACTION_STRUCT = T.StructType([T.StructField(name, S) for name in REACTION_FIELDS])
PATIENT_STRUCT = T.StructType(
    [T.StructField(name, S) for name in PATIENT_FIELDS]
    + [T.StructField("drug", T.ArrayType(DRUG_STRUCT)),
       T.StructField("reaction", T.ArrayType(REACTION_STRUCT))]
)
REPORT_STRUCT = T.StructType(
    [T.StructField(name, S) for name in REPORT_FIELDS]
    + [T.StructField("patient", PATIENT_STRUCT)]
)
PAGE_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(REPORT_STRUCT))])

# Gold tables of the star schema (column order is part of the contract).
FACT_EVENT_COLUMNS = [
    "id", "transmission_date", "receive_date", "serious", "seriousness_death",
    "seriousness_hospitalization", "seriousness_life_threatening", "seriousness_disabling",
    "seriousness_congenital_anomaly", "seriousness_other", "patient_onset_age",
    "patient_onset_age_unit", "patient_sex", "patient_weight",
]
FACT_EVENT_DRUG_COLUMNS = [
    "event_id", "drug_id", "drug_role", "drug_start_date", "drug_end_date", "dosage",
    "dosage_unit", "cumulative_dosage", "cumulative_dosage_unit",
]
CLEAN_DRUG_COLUMNS = [
    "event_id", "medicinal_product", "active_substance", "drug_role", "drug_start_date",
    "drug_end_date", "dosage", "dosage_unit", "cumulative_dosage", "cumulative_dosage_unit",
]
FACT_EVENT_REACTION_COLUMNS = ["event_id", "reaction_name", "reaction_outcome"]
DIM_COLUMNS = ["id", "medicinal_product", "active_substance"]

# Grain of a drug fact row: one row per these values, NULLs equal.
DRUG_GRAIN = ["event_id", "medicinal_product", "active_substance", "drug_role",
              "drug_start_date", "dosage"]
# Columns that decide which duplicate drug row survives (least first, NULLs last).
DRUG_TIEBREAK = ["drug_end_date", "dosage_unit", "cumulative_dosage", "cumulative_dosage_unit"]

# Ranking of report copies: the greatest copy of an id wins. The last two
# fields only separate copies that the first three cannot (two spellings of
# one page number, or one file landed twice).
RANK_FIELDS = ["file_date", "page", "position", "source_file", "landed_at"]
