"""Code lists of the adverse-event source and their labels.

These are the source's published code values; the labels are what the
warehouse stores. Values are compared as exact text unless noted.
"""

# patient.patientonsetageunit: unit of the onset age. Other codes decode to NULL.
AGE_UNIT_LABELS = {
    "800": "decade",
    "801": "year",
    "802": "month",
    "803": "week",
    "804": "day",
    "805": "hour",
}

# patient.patientsex. Other codes decode to "unknown".
SEX_LABELS = {"1": "male", "2": "female"}

# drug.drugcharacterization: the drug's role in the report. Other codes decode to "unknown".
DRUG_ROLE_LABELS = {"1": "suspect", "2": "concomitant", "3": "interacting"}

# drug.drugstructuredosageunit and drug.drugcumulativedosageunit. Leading
# zeros matter; other codes decode to NULL.
DOSE_UNIT_LABELS = {"001": "kg", "002": "g", "003": "mg", "004": "mcg"}

# reaction.reactionoutcome, compared as a number (so "03" is 3). Other
# values decode to "unknown".
OUTCOME_LABELS = {
    1: "recovered",
    2: "recovering",
    3: "not recovered",
    4: "recovered with sequelae",
    5: "fatal",
}

# Roles the drug fact accepts (the decode labels plus the fallback).
ACCEPTED_DRUG_ROLES = ["suspect", "concomitant", "interacting", "unknown"]

UNKNOWN = "unknown"
