"""Feature specification: which columns are numeric slots, which are one-hot blocks, and what the target is."""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles for one classification job.

    numeric: columns assembled as numeric slots, in order; a column may repeat.
    encoded: categorical columns assembled as one-hot blocks, in order.
    indexed: every categorical column that is indexed (a superset of ``encoded``); rows holding a value
        outside the training vocabulary of any indexed column are skipped under the ``skip`` policy.
    one_hot: columns that get a one-hot block, assembled or not (a superset of ``encoded``, which it defaults to).
    label: the two-valued target column.
    invalid: what indexing does with values it has not seen: ``skip`` drops the row, ``keep`` maps them to
        an extra index K (an all-zero one-hot block), ``error`` fails the job.
    """

    numeric: tuple[str, ...]
    encoded: tuple[str, ...]
    indexed: tuple[str, ...] = field(default=())
    label: str = "label"
    invalid: str = "skip"
    one_hot: tuple[str, ...] = field(default=())

    def __post_init__(self) -> None:
        if not self.indexed:
            object.__setattr__(self, "indexed", tuple(dict.fromkeys(self.encoded)))
        if not self.one_hot:
            object.__setattr__(self, "one_hot", tuple(dict.fromkeys(self.encoded)))
        missing = [c for c in self.encoded if c not in self.one_hot] + [c for c in self.one_hot if c not in self.indexed]
        if missing:
            raise ValueError(f"encoded columns must also be indexed and one-hot encoded: {missing}")
        if self.invalid not in ("skip", "keep", "error"):
            raise ValueError(f"invalid policy must be skip, keep or error, not {self.invalid!r}")

    def with_invalid(self, invalid: str) -> "FeatureSpec":
        return replace(self, invalid=invalid)

    @staticmethod
    def index_col(name: str) -> str:
        return f"{name}__idx"

    @staticmethod
    def block_col(name: str) -> str:
        return f"{name}__vec"
