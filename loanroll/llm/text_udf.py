"""Arrow UDFs that score one text at a time.

Spark partitions the texts and hands them over in Arrow batches; the scorer is
opened once per Python worker and reused by its later tasks. A worker keeps one
scorer: before it opens another, it drops the last one with all that it cached.
"""

from __future__ import annotations

import gc
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

#: Texts that are Python objects at once; the rest of a batch stays in Arrow's memory.
SLICE_TEXTS = 500

_OPENED: dict[tuple, Callable[[bytes], tuple]] = {}


def _opened(open_scorer: Callable[..., Callable[[bytes], tuple]], args: tuple) -> Callable[[bytes], tuple]:
    key = (open_scorer.__module__, open_scorer.__qualname__, args)
    if key not in _OPENED:
        _OPENED.clear()
        gc.collect()  # cached states refer to each other
        _OPENED[key] = open_scorer(*args)
    return _OPENED[key]


def score_texts(
    text: Column | str,
    fields: dict[str, pa.DataType],
    open_scorer: Callable[..., Callable[[bytes], tuple]],
    *args,
) -> Column:
    """A struct column with ``fields`` for each text; a null text counts as empty.

    ``open_scorer(*args)`` returns the function that maps a text's UTF-8 bytes
    to the values of the fields; its arguments are hashable. The
    column is marked non-deterministic so that a filter on one of its fields
    doesn't make Spark score the text again.
    """

    def run(texts: pa.Array) -> pa.Array:
        score = _opened(open_scorer, args)
        scored = []
        for at in range(0, max(1, len(texts)), SLICE_TEXTS):
            rows = [score(t or b"") for t in texts[at : at + SLICE_TEXTS].cast(pa.binary()).to_pylist()]
            columns = zip(*rows) if rows else [[] for _ in fields]
            arrays = [pa.array(values, kind) for values, kind in zip(columns, fields.values())]
            scored.append(pa.StructArray.from_arrays(arrays, names=list(fields)))
        return pa.concat_arrays(scored)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    udf = F.arrow_udf(run, from_arrow_type(pa.struct(list(fields.items()))))
    return udf.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
