"""Column names, feature groups and thresholds for the student-aid data."""

KEY = "mrun"
YEAR = "anio"
OUTCOME = "obtuvo_beneficio"
RAW_OUTCOME = "obtuvo_beneficio_raw"

APPLICATIONS = "applications"
ALLOCATIONS = "allocations"

# The application process used for modelling; special processes get descriptive analysis only.
MODELLED_PROCESS = "GENERAL"

# Models are developed on one year and tested once on the next.
DEVELOPMENT_YEAR = 2024
HOLDOUT_YEAR = 2025

SEED = 42
DEFAULT_THRESHOLD = 0.5
FROZEN_THRESHOLD = 0.42

# Placeholders for nulls in grouping keys (MISSING) and categorical features (NO_CATEGORY).
MISSING = "__MISSING__"
NO_CATEGORY = "NA"

CONTINUOUS = ("nem", "edad")
ORDINAL = ("quintil_se4",)
NOMINAL = ("cod_depe", "genero", "nacionalidad")
MODEL_VARIABLES = ("nem", "quintil_se4", "cod_depe", "edad", "genero", "nacionalidad")
PREDICTORS = (*MODEL_VARIABLES, "etnia")
NUMBER_COLUMNS = (*PREDICTORS, "decil_se4")
PLACES = ("nombre_region", "nombre_comuna")

# Categories below this percentage of records are considered rare.
RARE_PERCENT = 1

# School types (cod_depe) by funding group.
SCHOOL_GROUPS = {
    "PUBLICO_MUNICIPAL": (1, 2, 6),
    "PARTICULAR_SUBVENCIONADO": (3, 5),
    "PARTICULAR_PAGADO": (4,),
}
UNKNOWN_SCHOOL_GROUP = "DESCONOCIDO"
