"""Messages at the edge of what counts as valid, with their results written out."""

import pytest
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root
from shopflow.sources.app_log import parse_app_messages
from shopflow.sources.cdc import normalize_changes


def test_message_validity(spark):
    # Made-up messages, some of them deliberately malformed.
    expected = {
        '{"common": {"mid": "a"}, "ts": 1763720272629}': 1763720272629,
        '{"common": {"mid": "a"}, "ts": 1763720272629.0}': 1763720272629,
        '{"common": {"mid": 5}, "ts": 1763720272629}': None,
        '{"common": {"mid": "a"}, "ts": "1763720272629"}': None,
        '{"common": {"mid": "a"}, "ts": 1763720272629} and more': None,
        '{"common": {"mid": "a"}, "ts": 1}, {"common": {"mid": "a"}, "ts": 1}': None,
        "[1]": None, "": None, "text": None,
    }
    rows = parse_app_messages(spark.createDataFrame([(v,) for v in expected], "value string"))
    got = {r.value: r.ts for r in rows.select("value", F.when(F.col("valid"), F.col("m.ts")).alias("ts")).collect()}
    assert got == expected


@pytest.mark.parametrize("written", ["1.50", "1e3", "12345678901234567890.123", "-0.10", "7", "12345678901234567890"])
def test_numbers_stay_as_written(spark, written):
    value = ('{"before": null, "after": {"id": 1, "n": %s, "s": "at: 2.50, \\"3.0\\"", "o": {"x": 4, "y": [5]}, "z": null},'
             ' "source": {"db": "d", "table": "t", "pos": 9}, "op": "CREATE", "ts_ms": 1763720272629}' % written)
    row = normalize_changes(spark.createDataFrame([(value,)], "value string")).first()
    assert row.data == {"id": "1", "n": written, "s": 'at: 2.50, "3.0"', "o": '{"x":4,"y":[5]}', "z": None}
    assert row.pos == 9


def test_checkpoint_folder_is_required_on_a_cluster():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
