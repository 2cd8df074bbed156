"""Builders for small test corpora. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS = "doc_id long, text string, source string"

# Texts that tend to break tokenizers and regexes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two   words \n",
    "no\u00a0break\u2003spaces\x1c\x85here",
    "nul\x00byte and \u2581marks\u2581\u2581 and \ufffd",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "\U0001f600\U0001f9ea \U00020000 e\u0301 \u0130\u212a\u017f \u4e2d\u6587\uff0c\u65e5\u672c\u8a9e\u3002",
    "it's they'll 'd 12345 3.14!!!\n\n\n   x",
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id key document digest salt salts node row_no size host path rule verdict kept n_words words tokens token "
    "copies cells cell position target weight ids tree spans first payload at queue"
).split()


def table(spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    )
    return df.repartition(3).withColumns(
        {name: F.lit("x") for name in CLASHING_NAMES if name not in fields.names}
    )


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(spark, [(doc_id, text, "site") for doc_id, text in enumerate(texts)])


def make_random_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows as dicts, keyed by the first column."""
    return {row[df.columns[0]]: row for row in df.toArrow().to_pylist()}


def compute_expected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its connected component id (the smallest reachable node) and its degree."""
    component = {node: node for node in nodes}
    degree = dict.fromkeys(nodes, 0)
    for a, b in edges:
        degree[a], degree[b] = degree[a] + 1, degree[b] + 1
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    return {node: (component[node], degree[node]) for node in nodes}
