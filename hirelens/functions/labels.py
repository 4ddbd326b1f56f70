"""Encode stage labels as small integers and bitmasks, which are cheaper to shuffle and aggregate than strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    get,
    getbit,
    lit,
    when,
)

from hirelens.functions import as_column
from hirelens.stages import Step


def step_position(label: Column | str, steps: Sequence[Step]) -> Column:
    """Return the zero-based index of the step that the label belongs to, or null if there is none."""
    label = as_column(label)
    position = when(label.isin(*steps[0].labels), 0)
    for index, step in enumerate(steps[1:], start=1):
        position = position.when(label.isin(*step.labels), index)
    return position


def label_position(label: Column | str, labels: Sequence[str]) -> Column:
    """Return the zero-based index of the label in `labels`, or null if it is not found."""
    return step_position(label, [Step(name, (name,)) for name in labels])


def label_at(position: Column | str, labels: Sequence[str]) -> Column:
    return get(lit(list(labels)), as_column(position).cast("int"))


def step_mask(label: Column | str, steps: Sequence[Step]) -> Column:
    """Aggregate labels into a bitmask where bit `i` is set if any label in the group belongs to `steps[i]`."""
    bit = call_function("shiftleft", lit(1).cast("long"), step_position(label, steps))
    return bit_or(coalesce(bit, lit(0)))


def step_flag(mask: Column | str, position: int) -> Column:
    """Return 1 if the bit at `position` is set in the `step_mask`, otherwise 0."""
    return getbit(mask, lit(position)).cast("int")


def step_counts(
    mask: Column | str, steps: Sequence[Step], prefix: str = "n_"
) -> list[Column]:
    """Return one aggregate per step, counting the masks in the group with that step's bit set."""
    return [
        F.sum(step_flag(mask, index)).alias(prefix + step.name)
        for index, step in enumerate(steps)
    ]
