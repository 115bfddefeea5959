"""Urgency levels and dataset splits shared by all jobs."""

NORMAL = "normal"
ATTENTION = "atenção"
URGENT = "urgente"

# Ordered from least to most urgent. Reports, matrices and probability vectors all use this order.
LEVELS = (NORMAL, ATTENTION, URGENT)

# Column name suffix for each level, as in `prob_atencao`.
LEVEL_SUFFIXES = {NORMAL: "normal", ATTENTION: "atencao", URGENT: "urgente"}

PROBABILITY_COLUMNS = tuple(f"prob_{suffix}" for suffix in LEVEL_SUFFIXES.values())
WEIGHT_COLUMNS = tuple(f"w_{suffix}" for suffix in LEVEL_SUFFIXES.values())

SPLITS = ("train", "validation", "test")
EVALUATION_SPLITS = ("validation", "test")
SOURCE_FILES = ("train", "test")
