"""Array column expressions that scale near-linearly with array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside a lambda, Spark would otherwise re-evaluate the expression for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_sums(column: Column) -> Column:
    """Compute the inclusive prefix sums of an array with a Hillis-Steele scan."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        n_steps = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1))))
        return F.aggregate(indices(n_steps), values, add_shifted)

    return let(column.cast("array<long>"), scan)


def merge_runs(
    items: Column,
    is_same_run: Callable[[Column, Column], Column],
    merge: Callable[[Column, Column], Column],
) -> Column:
    """Sort ``items`` and replace each run with ``merge(first, last)``.

    Adjacent items belong to the same run when ``is_same_run(item, next_item)`` is true.
    """

    def collapse_runs(sorted_items: Column) -> Column:
        def is_run_end(i: Column) -> Column:
            return ~is_same_run(
                F.get(sorted_items, i), F.get(sorted_items, i + 1)
            ).eqNullSafe(True)

        run_starts = F.filter(sorted_items, lambda _, i: is_run_end(i - 1))
        run_ends = F.filter(sorted_items, lambda _, i: is_run_end(i))
        return F.zip_with(run_starts, run_ends, merge)

    return let(F.sort_array(items), collapse_runs)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (``start``, ``stop``) spans. Spans must not be nested."""
    return merge_runs(
        spans,
        lambda span, next_span: next_span.start <= span.stop,
        lambda first, last: F.struct(
            first.start.alias("start"), last.stop.alias("stop")
        ),
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove lines from ``text`` by zero-based index. A null ``line_numbers`` removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(indices(F.size(lines)), line_numbers)
        return F.array_join(
            F.transform(remaining_indices, lambda i: F.get(lines, i)), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
