"""Later deliveries, published versions, strict builds and the history of reports."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F
from dimflow.sources.csv_lines import split_line


def fields_of(line):
    """The rule for one line, character by character; None if an enclosed field is broken."""
    fields, at = [], 0
    while True:
        if line[at : at + 1] == '"':
            text, at = "", at + 1
            while line[at : at + 1] != '"' or line[at : at + 2] == '""':
                if at >= len(line):
                    return None
                text += line[at]
                at += 2 if line[at] == '"' else 1
            at += 1
            if at < len(line) and line[at] != ",":
                return None
        else:
            end = line.find(",", at) if "," in line[at:] else len(line)
            text, at = line[at:end] or None, end
        fields.append(text)
        if at >= len(line):
            return fields
        at += 1


def test_lines_split_by_their_own_quotes(spark):
    pick = random.Random(1)
    lines = ["", ",", '""', '"', '"Dra"ma,1', ',"' + 'x""' * 20_000 + '"', *("".join(pick.choices('",ab ', k=pick.randint(0, 12))) for _ in range(5000))]
    found = spark.createDataFrame(enumerate(lines), "i int, line string").select("i", split_line(F.col("line")).alias("fields")).collect()
    assert [r.fields for r in sorted(found)] == [fields_of(line) for line in lines]


# Made-up lines, some damaged on purpose.
LINES = [
    ("genre", 1, "movie_id,genre"), ("genre", 2, "tt1,Drama"), ("genre", 3, 'tt2,"Dra'), ("genre", 4, 'tt3,"Dra"ma'), ("genre", 5, "tt4"),
    ("genre", 6, ""), ("genre", 7, 'tt5,"a ""b"", c"'), ("genre", 8, "tt6," + "x" * 21), ("genre", 9, ',""'),
    ("people", 2, 'nm1,"NULL",NULL,,'), ("people", 3, "nm2,A,tall,,"), ("unknown", 2, "a,b"),
]


def some_lines(spark, lines=LINES, file="one.csv"):
    return spark.createDataFrame([(i, t, file, n, line) for i, (t, n, line) in enumerate(lines)], "line_id bigint, table_name string, file_name string, line_no bigint, line string")
