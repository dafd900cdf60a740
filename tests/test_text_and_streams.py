import pytest

from tributary.plans import person_sql as q
from tributary.plans import streams, text
from tests.oracle import assert_same, rows_of, sql_rows

CASES = [
    (text.flat_map_tokens, text.LINE_TOKENS_SQL),
    (text.table_scan_select, text.ALL_WORDS_SQL),
    (text.word_count_to_text, text.WORD_COUNTS_SQL),
    (text.group_having, text.WORDS_SEEN_TWICE_SQL),
    (streams.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (streams.windowed_word_count, text.WINDOWED_WORD_COUNTS_SQL),
    (streams.running_keyed_sum, q.RUNNING_CLASS_COUNT_SQL),
    (streams.topic_source_decode, q.DISTINCT_TOPIC_RECORDS_SQL),
    (streams.topic_dedup_exactly_once, q.DISTINCT_TOPIC_RECORDS_SQL),
    (streams.person_topic_relay, q.RELAYED_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_approx_top_words_error_bounds(spark, small):
    true = dict(sql_rows(small, text.WORD_COUNTS_SQL).keys())
    n = sum(true.values())
    got = {r["word"]: r["est_count"] for r in text.approx_top_words(spark, small).collect()}
    assert len(got) <= 100
    for w, est in got.items():
        assert abs(est - true[w]) <= 0.001 * n
    hundredth = sorted(true.values(), reverse=True)[min(99, len(true) - 1)]
    for w, c in true.items():
        if c > hundredth + 0.002 * n:
            assert w in got


def test_word_count_text_file(spark, small, tmp_path):
    out = str(tmp_path / "counts")
    counts = text.word_count_to_text(spark, small, out)
    lines = [r[0] for r in spark.read.text(out, lineSep="\n").collect()]
    import glob
    assert len(glob.glob(out + "/part-*")) == 1
    want = sorted(f"({r['word']},{r['count']})" for r in counts.collect())
    assert sorted(lines) == want


def test_watermark_window_max_runs(spark, small):
    df = streams.watermark_window_max(spark, small)
    full = rows_of(df)
    assert sum(full.values()) > 0
