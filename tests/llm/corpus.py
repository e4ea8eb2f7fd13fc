"""Small synthetic corpora and text helpers for tests."""

import random

import pyarrow.parquet as pq

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic edge cases: unusual whitespace, control characters, contractions, combining marks, emoji and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "12345 !!! ...",
    "a",
    "It's  we'll   THEY'RE you've\n\n I'd 'm ''ll",
    "nul\x00byte \x1c\x1f \x85 no\u00a0break\u00a0 \u2003wide\u3000 \u200b",
    "İstanbul ΟΔΟΣ Straße ǅ ﬁn Å",
    "cafe\u0301 q\u0323\u0307 \u1112\u1161\u11ab",
    "日本語の文章です。 한국어 текст العربية",
    "👩‍👩‍👧 🙂🙂🙂 ½ ² ٣ a\u088f's \U000323b0",
    "one<|endoftext|>two !<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof",
    "a" * 301,
    "ab" * 200,
]


def words(
    count: int, seed: int, letters: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def make_docs_df(texts, partitions: int = 3):
    """Create a repartitioned documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df("doc_id long, text string", list(enumerate(texts))).repartition(
        partitions
    )


def load_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    arrow_table = pq.read_table(f"{sample_dir}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def get_shingles(text: str | None) -> list[tuple]:
    """Return all lowercase five-word shingles. A text with fewer than five words yields a single shingle."""
    tokens = "".join(character.lower()[0] for character in text or "").encode().split()
    return [
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    ]
