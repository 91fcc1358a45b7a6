"""JDBC reading and loading pass the right options to Spark, checked with stand-in objects (no database)."""

from pyspark.sql.types import StructType

from rollcall.sinks.jdbc import load_profile_table
from rollcall.sources.jdbc import read_jdbc


class Recorder:
    """Records every call made on it and returns itself, like Spark's reader and writer builders."""

    def __init__(self, log, result=None):
        self.log, self.result = log, result

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.log.append((name, args, kwargs))
            if name == "first":
                return self.result
            return self
        return call


class FakeSession:
    def __init__(self, bounds):
        self.log = []
        self.read = Recorder(self.log, bounds)


def test_read_jdbc_splits_the_id_range_and_sets_the_fetch_size():
    spark = FakeSession((10, 990))
    read_jdbc(spark, "jdbc:x://db", "registry", {"user": "u"}, "person_id", 16, fetch_size=5000)
    calls = [c for c in spark.log if c[0] == "jdbc"]
    bounds_query, table_read = calls
    assert "MIN(person_id)" in bounds_query[1][1] and "FROM registry" in bounds_query[1][1]
    kwargs = table_read[2]
    assert kwargs["column"] == "person_id" and kwargs["numPartitions"] == 16
    assert kwargs["lowerBound"] == 10 and kwargs["upperBound"] == 991
    assert kwargs["properties"]["fetchsize"] == "5000" and kwargs["properties"]["user"] == "u"


class FakeFrame:
    def __init__(self, log):
        self.log = log

    def limit(self, n):
        self.log.append(("limit", n))
        return self

    def repartition(self, n):
        self.log.append(("repartition", n))
        return self

    @property
    def write(self):
        return Recorder(self.log)


def test_profile_load_creates_the_table_then_appends_in_parallel():
    log = []
    load_profile_table(FakeFrame(log), "jdbc:x://db", "profile", {"user": "u"}, num_partitions=12)
    modes = [c for c in log if isinstance(c, tuple) and c[0] == "mode"]
    assert [m[1][0] for m in modes] == ["append", "append"]
    created = [c for c in log if c[0] == "option" and c[1][0] == "createTableColumnTypes"]
    assert created and [f.name for f in StructType.fromDDL(created[0][1][1])] == ["emd5"]
    tables = [c[1][1] for c in log if c[0] == "jdbc"]
    assert tables == ["profile", "profile"]
    assert ("repartition", 12) in log and ("limit", 0) in log
