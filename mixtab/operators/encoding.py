"""Feature encoding: index categories, one-hot encode them and assemble the feature vector.

The encoder is a stock ``PipelineModel`` of four stages, so it transforms, saves and loads like any Spark ML
model:

1. one multi-column ``StringIndexerModel`` over every indexed column (vocabularies from
   :mod:`mixtab.operators.vocabulary`, all learnt in a single aggregation job);
2. a separate ``StringIndexerModel`` for the label, so a lenient feature policy can never add a third class;
3. a ``OneHotEncoder`` with the last index dropped (its fit reads only column metadata, no data);
4. a ``VectorAssembler`` over the numeric slots and one-hot blocks, in the order of the spec.

Scoring with it is a chain of JVM projections: no Python and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtab.operators.vocabulary import (
    fit_label_vocabulary,
    fit_vocabularies,
    indexer_models,
    label_indexer_model,
    order_vocabulary,
)
from mixtab.spec import FeatureSpec

FEATURES = "features"
LABEL_IDX = "label_idx"


def fit_encoder(train: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit the encoder on ``train`` only: the label is checked first, then one job counts all indexed columns."""
    labels = fit_label_vocabulary(train, spec.label)
    vocab = fit_vocabularies(train, spec.indexed) if spec.indexed else {}
    return encoder_from_vocabularies(train, spec, vocab, labels)


def encoder_from_vocabularies(
    df: DataFrame, spec: FeatureSpec, vocab: dict[str, list[str]], labels: list[str]
) -> PipelineModel:
    """Build the encoder from known vocabularies; ``df`` supplies only the schema.

    A column whose block has no slots (one value, and none kept for unseen ones) is indexed but not one-hot encoded.
    """
    blocks = [c for c in spec.one_hot if block_width(vocab[c], spec)]
    assembled = [c for c in spec.encoded if c in blocks]
    stages = [
        *indexer_models(vocab, spec.indexed, spec.invalid),
        label_indexer_model(labels, spec.label, LABEL_IDX),
        OneHotEncoder(
            inputCols=[FeatureSpec.index_col(c) for c in blocks],
            outputCols=[FeatureSpec.block_col(c) for c in blocks],
            dropLast=True,
        ),
        VectorAssembler(
            inputCols=[*spec.numeric, *[FeatureSpec.block_col(c) for c in assembled]],
            outputCol=FEATURES,
            handleInvalid="error",
        ),
    ]
    return Pipeline(stages=stages).fit(df)


def block_width(values: Sequence[str], spec: FeatureSpec) -> int:
    """Slots of a column's one-hot block: K-1, or K when unseen values are kept (they set no slot)."""
    return len(values) if spec.invalid == "keep" else len(values) - 1


def encoder_vocabularies(encoder: PipelineModel) -> dict[str, list[str]]:
    """Vocabularies held by a fitted (or reloaded) encoder, the label's under its own column name."""
    out: dict[str, list[str]] = {}
    for stage in encoder.stages:
        if isinstance(stage, StringIndexerModel):
            cols = stage.getInputCols() if stage.isSet("inputCols") else [stage.getInputCol()]
            for c, labels in zip(cols, stage.labelsArray):
                out[c] = list(labels)
    return out


def unseen_values(encoder: PipelineModel, spec: FeatureSpec) -> Column:
    """A row's categories that the encoder doesn't know, null ones too, as a list of ``(column_name, value)``.

    The vocabularies are part of the expression, so nothing is joined.
    """
    vocab = encoder_vocabularies(encoder)
    found = []
    for c in spec.indexed:
        known = F.coalesce(F.col(f"`{c}`").isin(vocab[c]), F.lit(False))
        found.append(F.when(~known, F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value"))))
    return F.array_compact(F.array(*found))


def encoder_labels(encoder: PipelineModel) -> list[str]:
    """The two label values of a fitted encoder; index 0 is the commoner training label."""
    for stage in encoder.stages:
        if isinstance(stage, StringIndexerModel) and stage.getOutputCol() == LABEL_IDX:
            return list(stage.labelsArray[0])
    raise ValueError("encoder has no label indexer")


def feature_layout(encoder: PipelineModel, spec: FeatureSpec) -> list[tuple[int, str]]:
    """``(slot, feature_name)`` for every slot of the assembled vector.

    Numeric slots carry the column name; one-hot slots carry ``column=value``.  A block has K-1 slots, or K
    when unseen values are kept (they take index K, which sets no slot).
    """
    vocab = encoder_vocabularies(encoder)
    names = list(spec.numeric)
    for c in spec.encoded:
        values = vocab[c]
        names.extend(f"{c}={v}" for v in values[: block_width(values, spec)])
    return list(enumerate(names))


def block_offsets(encoder: PipelineModel, spec: FeatureSpec) -> dict[str, int]:
    vocab = encoder_vocabularies(encoder)
    offsets, pos = {}, len(spec.numeric)
    for c in spec.encoded:
        offsets[c] = pos
        pos += block_width(vocab[c], spec)
    return offsets


def column_slots(encoder: PipelineModel, spec: FeatureSpec) -> dict[str, list[int]]:
    """The slots of the assembled vector that each input column fills; a repeated numeric column fills several."""
    slots: dict[str, list[int]] = {}
    for i, c in enumerate(spec.numeric):
        slots.setdefault(c, []).append(i)
    vocab = encoder_vocabularies(encoder)
    for c, start in block_offsets(encoder, spec).items():
        slots.setdefault(c, []).extend(range(start, start + block_width(vocab[c], spec)))
    return slots


def encoding_steps(encoder: PipelineModel) -> list[tuple[str, str, int]]:
    """What a fitted or reloaded encoder does, as ``(step, column, size)`` in column order.

    Each category column has an ``index`` step with the number of its values and, if it gets a one-hot block, a
    ``one_hot`` step with the block's slots (none for a column with one value, which the encoder leaves out).  The label
    is indexed next, and ``assemble`` gives the length of the vector, whose column it names.
    """
    one_hot, columns, steps = {}, [], []
    for stage in encoder.stages:
        if isinstance(stage, OneHotEncoderModel):
            one_hot = {c: n - stage.getDropLast() for c, n in zip(stage.getInputCols(), stage.categorySizes)}
        elif isinstance(stage, VectorAssembler):
            columns, assembled = stage.getInputCols(), stage.getOutputCol()
    for column, values in encoder_vocabularies(encoder).items():
        steps.append(("index", column, len(values)))
        block = one_hot.get(FeatureSpec.index_col(column), 0 if len(values) == 1 else None)
        if block is not None:
            steps.append(("one_hot", column, block))
    sizes = {FeatureSpec.block_col(c): size for step, c, size in steps if step == "one_hot"}
    return [*steps, ("assemble", assembled, sum(sizes.get(c, 1) for c in columns))]


def nonzero_slots(encoded: DataFrame, encoder: PipelineModel, spec: FeatureSpec, keep: Sequence[str]) -> DataFrame:
    """``(*keep, slot, value)`` for every non-zero slot of the assembled vector, one row per slot.

    Slots come from the numeric and index columns, so the work per row does not grow with the vocabularies.
    """
    offsets = block_offsets(encoder, spec)
    pairs = [(F.lit(i), F.col(f"`{c}`").cast("double")) for i, c in enumerate(spec.numeric)]
    pairs += [(F.lit(offsets[c]) + index, F.when(index.isNotNull(), 1.0)) for c, index in _set_indices(encoder, spec)]
    slots = F.array(*[F.struct(slot.cast("int").alias("slot"), value.alias("value")) for slot, value in pairs])
    return encoded.select(*keep, F.inline(slots)).where(F.col("value") != 0.0)


def one_hot_slots(encoded: DataFrame, encoder: PipelineModel, spec: FeatureSpec, keep: Sequence[str]) -> DataFrame:
    """``(*keep, column_name, slot, value)`` for each set slot of each one-hot block (slot within the block)."""
    slots = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), index.cast("int").alias("slot"), F.lit(1.0).alias("value"))
            for c, index in _set_indices(encoder, spec)
        ]
    )
    return encoded.select(*keep, F.inline(slots)).where(F.col("slot").isNotNull())


def _set_indices(encoder: PipelineModel, spec: FeatureSpec) -> list[tuple[str, Column]]:
    """Each encoded column with its index where that sets a slot of the block, else null."""
    vocab = encoder_vocabularies(encoder)
    index = {c: F.col(f"`{FeatureSpec.index_col(c)}`") for c in spec.encoded}
    return [(c, F.when(index[c] < block_width(vocab[c], spec), index[c])) for c in spec.encoded]


__all__ = [
    "FEATURES",
    "LABEL_IDX",
    "fit_encoder",
    "encoder_from_vocabularies",
    "block_width",
    "encoder_vocabularies",
    "encoder_labels",
    "feature_layout",
    "block_offsets",
    "column_slots",
    "encoding_steps",
    "unseen_values",
    "nonzero_slots",
    "one_hot_slots",
    "order_vocabulary",
]
