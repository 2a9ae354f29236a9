"""Column presets for the census income tables."""

from __future__ import annotations

from dataclasses import replace

from mixtab.spec import FeatureSpec

# Categorical columns of a census record, in export order; all are indexed.
CENSUS_CATEGORICAL = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
)

# The classic layout: education_num is assembled twice, capital_gain never, and sex is indexed but not
# assembled.  Kept as it is so results stay comparable with models built on it.
PARITY = FeatureSpec(
    numeric=("age", "fnlwgt", "education_num", "education_num", "capital_loss", "hours_per_week"),
    encoded=("workclass", "education", "marital_status", "occupation", "relationship", "race", "native_country"),
    indexed=CENSUS_CATEGORICAL,
    label="label",
    invalid="skip",
)

# The corrected layout: capital_gain in place of the repeated education_num, and sex assembled.
COMPLETE = FeatureSpec(
    numeric=("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"),
    encoded=CENSUS_CATEGORICAL,
    indexed=CENSUS_CATEGORICAL,
    label="label",
    invalid="skip",
)

# The parity layout with a one-hot block also for sex, which other models can assemble from the same encoder.
PARITY_ALL_BLOCKS = replace(PARITY, one_hot=CENSUS_CATEGORICAL)

# Every categorical column as a one-hot block (for reporting one-hot slots of all eight columns).
ALL_BLOCKS = COMPLETE

TRAIN = "census_train"
TEST = "census_test"
