"""Brute-force reference implementations of the operators, and small test corpora to compare them on."""

import random
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starmart.llm.tokenization import tokenizer_path
from tests.support import create_df

# Edge-case inputs shared by all operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "two  words",
    "Ünïcode ÜNÏCODE no break    ideographic　\n space 数据 🙂 é",
    "nul\x00byte\x0bvertical\x0cfeed\x1cseparator",
    "it's they'll 3.14 ... (a)\n\n  indented   \n",
    "the same words again " * 5,
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(
    rng: random.Random, text: str, num_edits: int, vocabulary: int = 10**9
) -> str:
    """Replace up to ``num_edits`` randomly chosen words in a text."""
    words = text.split()
    for index in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[index] = f"x{rng.randrange(vocabulary)}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def extract_alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def build_shingles(words: Sequence, shingle_size: int) -> set[tuple]:
    """Return the distinct word n-grams of length ``shingle_size``. A shorter, non-empty input is a single shingle."""
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(ids[node] for node in component) for component in components]


def group_by_jaccard_similarity(
    rows: Sequence[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Cluster documents by all-pairs Jaccard similarity, returning each one's ID, shingle count and component ID."""
    ids = [row[0] for row in rows]
    shingle_sets = [
        build_shingles(split_on_whitespace(row[1]), shingle_size) for row in rows
    ]
    min_similarity, edges = Fraction(threshold), []
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap
            and Fraction(overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
            >= min_similarity
        ):
            edges.append((i, j))
    return list(zip(ids, map(len, shingle_sets), find_connected_components(ids, edges)))


def contamination(
    rows: Iterable[tuple], items: Iterable[tuple], window_size: int
) -> list[tuple]:
    """Match benchmark n-grams by brute force; return each document's ID, word count, hit positions and item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in build_shingles(extract_alphanumeric_words(text), window_size):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = extract_alphanumeric_words(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append((doc_id, len(words), sorted(hit_positions), sorted(item_ids)))
    return results


def tokenize_texts(
    tokenizer_name: str, texts: Iterable[str | None], eos_token_id: int
) -> list[list[int]]:
    """Tokenize each text without chunking and append the EOS token."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_token_id] for encoding in encodings]
