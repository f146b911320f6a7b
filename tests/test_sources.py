"""All input lines and names in this module, including the malformed ones, are synthetic test data."""

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import trusswork
from tests.conftest import settings
from tests.graphs import make_df, row_counts, rows

TEXT_LINES = {
    "1 2": (1, 2),
    "2\t3\r": (2, 3),
    " 3  1 0.5": (3, 1),
    "4": (4, None),
    "x 5": (None, 5),
    "007 +7": (7, 7),
    "8\r9": (8, 9),
    "1 #2": (1, None),
    "1.0 1e5": (None, None),
    "0x1f ٣": (None, None),
    "1,2 3\u00a04": (None, None),
    "5\u2028 6\x0b": (None, None),
    "- +": (None, None),
    f"{2**63 - 1} {-(2**63)}": (2**63 - 1, -(2**63)),
    f"{2**63} {'0' * 10_000}12": (None, 12),
}

CSV_LINES = {
    "a,b,note": ("a", "b"),
    '" a ","b,""c""",': (" a ", 'b,"c"'),
    '#a,back\\slash\\,"x"': ("#a", "back\\slash\\"),
    '"""","\\"': ('"', "\\"),
    "lonely": ("lonely", None),
    '"",b,x,y,z': (None, "b"),
    " ": (" ", None),
    'a,b,"left open': (None, None),
    'a,st"ray': (None, None),
    '"a"b,c': (None, None),
    '"' + '""' * 20_000 + '",' + "," * 20_000: ('"' * 20_000, None),
}


def write_input_files(tmp_path, **files: str) -> str:
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_text_parses_malformed_endpoints_as_null(spark, tmp_path):
    folder = write_input_files(
        tmp_path, edges="\n".join(TEXT_LINES), notes="# note\n\n \t\r\n  #1 2\n"
    )
    assert row_counts(trusswork.read_edges(spark, folder)) == Counter(
        TEXT_LINES.values()
    )


def test_text_supports_custom_separator_and_string_ids(spark, tmp_path):
    folder = write_input_files(tmp_path, edges="ann lee|bo\r\n1| 2|3\n|4\n")
    assert rows(trusswork.read_edges(spark, folder, sep="|")) == {
        (None, None),
        (1, 2),
        (None, 4),
    }
    string_edges = trusswork.read_edges(spark, folder, sep="|", id_type="string")
    assert rows(string_edges) == {("ann lee", "bo"), ("1", " 2"), (None, "4")}


def test_csv_lines_with_malformed_quoting_have_null_endpoints(spark, tmp_path):
    header = "source,target,note\n"
    folder = write_input_files(
        tmp_path, one=header + "\n".join(CSV_LINES), two=header + "\n"
    )
    edges = trusswork.read_edges(spark, folder, "csv", src="source", dst="target")
    assert row_counts(edges) == Counter(CSV_LINES.values())


def test_csv_endpoint_columns_are_resolved_by_name(spark, tmp_path):
    folder = write_input_files(tmp_path, edges='note;"to";from\r\n"x;y";2;1\r\n')
    assert rows(
        trusswork.read_edges(spark, folder, "csv", ";", "from", "to", "long")
    ) == {(1, 2)}
    with pytest.raises(ValueError, match="not in the header"):
        trusswork.read_edges(spark, folder, "csv", ";")


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, either_size):
    files = {
        "one": "source,target,note\na,b,hi\n",
        "two 50%": "\n\nnote,source,target\nhi,c,d\nnote,source,target\nsource,target,note\n",
        "three": '\ufeff"target",x,y,source\r\nf,,"1,2",e\r\nshort\r\n',
        "long": "target,source\n" + "".join(f"{n},x\n" for n in range(3000)),
        "empty": "",
    }
    expected = {("a", "b"), ("c", "d"), ("target", "note"), ("e", "f"), (None, "short")}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        edges = trusswork.read_edges(
            spark,
            write_input_files(tmp_path, **files),
            "csv",
            src="source",
            dst="target",
        )
        assert rows(edges) == expected | {("x", str(n)) for n in range(3000)}


def test_explicit_header_applies_only_to_headerless_files_unless_enforced(
    spark, tmp_path
):
    folder = write_input_files(tmp_path, bare="a,b\nsrc,dst\n", turned="dst,src\nd,c\n")
    with pytest.raises(ValueError, match="not in the header of .*bare"):
        trusswork.read_edges(spark, folder, "csv")
    assert rows(trusswork.read_edges(spark, folder, "csv", header=["src", "dst"])) == {
        ("a", "b"),
        ("c", "d"),
    }
    enforced = trusswork.read_edges(
        spark, folder, "csv", header=["src", "dst"], enforce_header=True
    )
    assert rows(enforced) == {("a", "b"), ("dst", "src"), ("d", "c")}


def test_empty_csv_files_yield_no_edges(spark, tmp_path):
    assert (
        rows(
            trusswork.read_edges(
                spark, write_input_files(tmp_path, nothing="\n"), "csv"
            )
        )
        == set()
    )


def random_name_pairs(alphabet: str) -> set[tuple[str, str]]:
    rng = random.Random(19)
    return {
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in "ab")
        for _ in range(2000)
    }


def test_csv_written_by_python_is_read_unchanged(spark, tmp_path):
    pairs, buffer = random_name_pairs('a ,"\\#\té😀\u2028'), io.StringIO()
    csv.writer(buffer).writerows([("src", "dst"), *pairs])
    assert (
        rows(
            trusswork.read_edges(
                spark, write_input_files(tmp_path, edges=buffer.getvalue()), "csv"
            )
        )
        == pairs
    )


@pytest.mark.parametrize(
    ("format", "alphabet"),
    [
        ("text", 'a ,"\\#é😀'),
        ("csv", 'aN ,"\\#\té😀\n\r\0\ufeff'),
        ("parquet", 'a ,"\\\n\0'),
    ],
)
def test_results_round_trip(spark, tmp_path, format, alphabet):
    expected = {(*pair, -(2**63)) for pair in random_name_pairs(alphabet)} | {
        ("src", "dst", None),
        (None, "", 1),
    }
    result = make_df(spark, expected, "src string, dst string, support bigint")
    trusswork.write_result(result, f"{tmp_path}/out", format)
    assert (
        rows(trusswork.read_result(spark, f"{tmp_path}/out", result.schema, format))
        == expected
    )


@pytest.mark.parametrize("format", ["text", "csv", "parquet"])
def test_existing_output_is_replaced_only_in_overwrite_mode(spark, tmp_path, format):
    path = f"{tmp_path}/out"
    original_df = make_df(spark, [(1, 2)])
    empty_df = make_df(spark, [])
    trusswork.write_result(original_df, path, format)
    with pytest.raises(AnalysisException, match="exists"):
        trusswork.write_result(empty_df, path, format)
    assert rows(trusswork.read_result(spark, path, original_df.schema, format)) == {
        (1, 2)
    }
    trusswork.write_result(empty_df, path, format, mode="overwrite")
    assert rows(trusswork.read_result(spark, path, original_df.schema, format)) == set()


def test_writes_text_as_headerless_tsv_and_csv_with_header(spark, tmp_path):
    for format, expected in {"text": "1\t2\n", "csv": "src,dst\n1,2\n"}.items():
        trusswork.write_result(make_df(spark, [(1, 2)]), f"{tmp_path}/{format}", format)
        assert [part.read_text() for part in (tmp_path / format).glob("part-*")] == [
            expected
        ]


def test_text_rejects_value_containing_separator(spark, tmp_path):
    with pytest.raises(Exception, match="cannot be written as delimited text"):
        trusswork.write_result(
            make_df(spark, [("a\tb",)], "id string"), f"{tmp_path}/out", "text"
        )


def test_failed_overwrite_preserves_existing_output(spark, tmp_path):
    original_df = make_df(spark, [("a",)], "id string")
    trusswork.write_result(original_df, f"{tmp_path}/out", "text")
    with pytest.raises(Exception, match="cannot be written as delimited text"):
        invalid_df = spark.range(3).selectExpr("concat(id, chr(9)) AS id")
        trusswork.write_result(invalid_df, f"{tmp_path}/out", "text", mode="overwrite")
    assert rows(
        trusswork.read_result(spark, f"{tmp_path}/out", original_df.schema, "text")
    ) == {("a",)}


def test_rejects_unknown_formats(spark, tmp_path):
    with pytest.raises(ValueError, match="format"):
        trusswork.read_edges(spark, str(tmp_path), "xml")
    with pytest.raises(ValueError, match="format"):
        trusswork.write_result(make_df(spark, []), str(tmp_path), "xml")
