"""Small test corpora. All texts defined here are synthetic."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.tokenization import resolve_tokenizer_path
from tests.helpers import table

# Column names the operators use themselves, added to inputs to test for collisions.
CONFLICTING_COLUMN_NAMES = (
    "score lang_pred held_out fingerprint component_id node root count row spans kept piece start "
    "length size key ids sequence_id offset grade weight draw item_id winner category toxic"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> str:
    """Generate random words of two to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a partitioned ``(doc_id, text)`` DataFrame with an extra column per conflicting name."""
    docs_df = table(spark, rows, "doc_id long, text string").repartition(num_partitions)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicates and extreme IDs."""
    return [
        (None, generate_text(900, 40)),
        (901, None),
        (902, ""),
        (903, " \t\n\r"),
        (904, generate_text(904, 30_000)),
        (905, "a" * 40_000),
        (906, generate_text(906, 30)),
        (906, generate_text(906, 30)),
        (907, "first of two texts"),
        (907, "second of two texts"),
        (908, "Ünï\u0000code 漢字 🙂 É x " * 12),
        (-(2**63), "Lowest"),
        (2**63 - 1, "two words"),
    ]


def deduplicate_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, in ascending ID order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a test table as row tuples."""
    arrow_table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def reference_token_ids(
    texts: dict[int, str], tokenizer_name: str, eos_id: int
) -> dict[int, list[int]]:
    """Encode each text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {
        doc_id: [*encoding.ids, eos_id] for doc_id, encoding in zip(texts, encodings)
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
