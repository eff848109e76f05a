"""CSV dialect: quoted newlines, doubled quotes, backslashes, empty strings and missing tokens."""

import os

from cinestat.functions.missing import NA_TOKENS
from cinestat.operators.crawl import map_na_tokens
from cinestat.session import new_work_dir
from cinestat.sources.csvfiles import read_csv, write_csv

DIALECT = 'k,txt,n\n1,"one\ntwo",5\n2,"say ""hi"", ok\nmore",6\n3,,7\n4,"",8\n5,"c:\\",9\n6,NA,10\n'


def test_dialect_file_reads_six_typed_rows(spark):
    folder = new_work_dir(spark, "dialect")
    os.makedirs(folder)
    with open(os.path.join(folder, "dialect.csv"), "w", encoding="utf-8") as fh:
        fh.write(DIALECT)
    df = read_csv(spark, folder, "k int, txt string, n int")
    got = [tuple(r) for r in df.orderBy("k").collect()]
    assert got == [(1, "one\ntwo", 5), (2, 'say "hi", ok\nmore', 6), (3, None, 7), (4, "", 8),
                   (5, "c:\\", 9), (6, "NA", 10)]
    assert map_na_tokens(df, ["txt"]).filter("k = 6").first().txt is None


def test_round_trip_keeps_text_byte_for_byte(spark):
    rows = [(1, "", None, float("nan")), (2, "a\r\nb\tc", " x ", 1.5), (3, ' q"q ', "\u3000", None)]
    df = spark.createDataFrame(rows, "k int, s string, t string, d double")
    path = new_work_dir(spark, "roundtrip") + "/x"
    write_csv(df, path)
    back = [tuple(r) for r in read_csv(spark, path, df.schema).orderBy("k").collect()]
    assert back[0][:3] == (1, "", None) and back[0][3] != back[0][3]
    assert back[1:] == [(2, "a\r\nb\tc", " x ", 1.5), (3, ' q"q ', "\u3000", None)]


def test_missing_tokens_match_exactly(spark):
    values = NA_TOKENS + [" NA", "na", "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    kept = [r.v for r in map_na_tokens(df).collect() if r.v is not None]
    assert sorted(kept) == sorted([" NA", "na", "x"])


def test_line_scan_gives_one_record_per_physical_line(spark):
    import glob
    import re

    from cinestat.sources.tables import FILM_COLUMNS, read_films
    from tests.conftest import data_dir

    films = read_films(spark, data_dir("odd"))
    path = new_work_dir(spark, "line-scan") + "/films"
    write_csv(films, path)
    lines = 0
    for name in glob.glob(f"{path}/*.csv"):
        with open(name, encoding="utf-8", newline="") as fh:
            physical = re.split(r"\r\n|\r|\n", fh.read())
        lines += sum(1 for ln in physical if ln.strip()) - 1
    scanned = read_csv(spark, path, None, multiline=False)
    assert scanned.columns == FILM_COLUMNS
    assert scanned.count() == lines
    assert lines > films.count()


def test_inferred_and_token_mapped_reads(spark):
    folder = new_work_dir(spark, "dialect")
    os.makedirs(folder)
    with open(os.path.join(folder, "dialect.csv"), "w", encoding="utf-8") as fh:
        fh.write(DIALECT)
    inferred = read_csv(spark, folder, infer=True)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "string", "int"]
    mapped = read_csv(spark, folder, "k int, txt string, n int", na_tokens=NA_TOKENS)
    got = {r.k: r.txt for r in mapped.collect()}
    assert got[6] is None and got[4] is None and got[1] == "one\ntwo"
