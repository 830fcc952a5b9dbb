import pyarrow as pa
from pyspark.sql import functions as F

from ledger_marts.llm import segments
from ledger_marts.llm.batches import BATCH_BYTES, configure_session
from ledger_marts.llm.words import split_words
from tests.llm.corpus import prose


def test_configure_session_limits_arrow_batch_size(spark):
    configure_session(spark)
    texts_df = spark.range(300, numPartitions=1).select(
        F.rpad(F.col("id"), 100_000, "x")
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size bigint",
    )
    assert max(row.size for row in sizes_df.collect()) < 1.1 * BATCH_BYTES


def test_segment_encoder_handles_cache_collisions_and_uncacheable_segments(monkeypatch):
    monkeypatch.setattr(segments, "REMEMBERED_SEGMENTS", 50)
    encoder = segments.SegmentEncoder(
        lambda words: ([*map(ord, word), 0] for word in words)
    )
    for texts in ([prose(1, 500), ""], [""], [prose(2, 500), prose(1, 500)]):
        expected = ["".join(f"{word}\0" for word in text.split()) for text in texts]
        actual = encoder(split_words(pa.array(texts))).to_pylist()
        assert [ids.decode("utf-32-le") for ids in actual] == expected
