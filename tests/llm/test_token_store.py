import random
import struct
import zlib

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from orderloom.llm import queries, token_store
from tests.llm.corpora import make_documents, make_edge_case_rows
from tests.llm.test_byte_bpe import FRAGMENTS
from tests.support.samples import assert_same_rows, select_fields, collect_rows


def make_encoder(vocabulary_name):
    tokenizer = Tokenizer.from_file(
        queries.vocabulary_path(vocabulary_name).removeprefix("file:")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def round_trip_token_store(
    docs, store_dir, vocabulary_name=queries.WORD_VOCABULARY, **options
):
    token_store.write_token_store(
        docs, str(store_dir), queries.vocabulary_path(vocabulary_name), 2, **options
    )
    return token_store.read_token_store(docs.sparkSession, str(store_dir))


def test_stored_tokens_query_matches_sequential_encoding(spark, corpus, corpus_dir):
    encode = make_encoder(queries.WORD_VOCABULARY)
    expected = []
    offset = 0
    for row in sorted(corpus["documents"], key=lambda row: row["doc_id"]):
        token_ids = encode(row["text"])
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": offset,
                "n_tokens": len(token_ids),
                "ids_crc32": checksum,
            }
        )
        offset += len(token_ids)
    assert_same_rows(queries.stored_tokens(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order(spark, odd_docs, tmp_path, name, by_word):
    rng = random.Random(1)
    random_rows = [
        (100 + index, "".join(rng.choices(FRAGMENTS, k=25))) for index in range(500)
    ]
    docs = odd_docs.unionByName(
        make_documents(spark, random_rows), allowMissingColumns=True
    )
    rows = sorted(
        collect_rows(round_trip_token_store(docs, tmp_path, name, by_word=by_word)),
        key=lambda row: row["start"],
    )
    encode = make_encoder(name)
    expected = [
        {"doc_id": doc_id, "ids": encode(text)}
        for doc_id, text, *_ in make_edge_case_rows() + random_rows
    ]
    assert_same_rows([select_fields(row, "doc_id", "ids") for row in rows], expected)
    assert [row["start"] for row in rows] == [
        0,
        *(row["start"] + row["n_tokens"] for row in rows[:-1]),
    ]

    orc_rows = [
        row
        for file in sorted(tmp_path.glob("tokens/*.orc"))
        for row in orc.read_table(file).to_pylist()
    ]
    assert [row["ids"] for row in orc_rows] == [row["ids"] for row in rows]
    doc_ids = [row["doc_id"] for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))


def test_orc_files_have_stripes_and_indexes_for_predicate_pushdown(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(token_store.ORC_OPTIONS, "orc.stripe.row.count", 5000)
    row_count = 12_000 * spark.sparkContext.defaultParallelism
    tokens_df = round_trip_token_store(
        spark.range(row_count).selectExpr("2 * id AS doc_id", "'one two' AS text"),
        tmp_path,
        by_word=True,
    )
    first_path = min(tmp_path.glob("tokens/*.orc"))
    orc_file = orc.ORCFile(first_path)
    assert orc_file.nstripes > 1 and orc_file.row_index_stride == 1000

    java = spark._jvm.org.apache
    options = java.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = java.orc.OrcFile.createReader(
        java.hadoop.fs.Path(str(first_path)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )

    filtered_df = tokens_df.filter("doc_id = 2468")
    assert (
        "EqualTo(doc_id,2468)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [(row.start, row.n_tokens) for row in filtered_df.collect()] == [
        (3 * 1234, 3)
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(no_docs, tmp_path):
    assert round_trip_token_store(no_docs, tmp_path).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        round_trip_token_store(no_docs, tmp_path)
