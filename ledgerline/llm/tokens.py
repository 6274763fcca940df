"""Byte-level BPE over distinct words: encode a corpus to token ids and decode it again.

Spark splits every text into words with the tokenizer's own split rule. Within a
batch of documents each distinct word is then encoded once, and the ids are
joined back to the text by word position; decoding joins ids to their pieces.
Words repeat far more often than they differ, so this does a fraction of the
work of encoding every text, and no word has to cross the network.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.corpus import read

BYTE_BPE = "byte_bpe_50k.json"
WORDS_AT_ONCE = 1 << 20
ENCODED_AT_ONCE = 1 << 14

# White space as Unicode defines it, spelled out because \s alone is ASCII here.
_BLANK = r"\s\x{85}\p{Z}"
#: How byte-level BPE splits a text: contractions, letters, digits, other signs, white space.
WORD_PATTERN = (r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^" + _BLANK + r"\p{L}\p{N}]+"
                r"|[" + _BLANK + r"]+(?![^" + _BLANK + r"])|[" + _BLANK + "]+")


def tokenizer_path(folder: str | None = None, name: str = BYTE_BPE) -> str:
    """A tokenizer file of ``folder``, by default of the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_definition(path: str) -> str:
    """The tokenizer file's JSON text. It is sent to the executors with the job, so they need no such file.

    Only byte-level BPE without a normaliser can be encoded word by word; others are refused.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    if parts["model"]["type"] != "BPE" or parts.get("normalizer") or split.get("type") != "ByteLevel" \
            or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def words_of(text: Column, definition: str) -> Column:
    """The words of each text as the tokenizer splits it. A null text has none.

    A text is left whole, for the tokenizer itself to split, if it holds the string
    of an added token (such as an end-of-text mark) or a character that this Java
    version does not know and so cannot class as a letter or digit.
    """
    text = F.coalesce(text, F.lit(""))
    added = [rf"\Q{token['content']}\E" for token in json.loads(definition).get("added_tokens", [])]
    return F.when(text.rlike("|".join([r"\p{Cn}", *added])), F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    return Tokenizer.from_str(definition)


def _ids_of_words(words: pa.Array, definition: str) -> pa.ListArray:
    """Token ids of each word of ``words``, encoding each distinct one once."""
    coded = words.dictionary_encode()
    parts = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(coded.dictionary), ENCODED_AT_ONCE):  # the library's own results take far more memory than the ids
        encoded = _tokenizer(definition).encode_batch_fast(coded.dictionary.slice(start, ENCODED_AT_ONCE).to_pylist(), add_special_tokens=False)
        parts.append(pa.array([one.ids for one in encoded], pa.list_(pa.int32())))
    return pa.concat_arrays(parts).take(coded.indices)


def encode(words: pa.ListArray, definition: str) -> pa.ListArray:
    """Token ids of each document, given its words. Words are encoded in runs of WORDS_AT_ONCE, which bounds memory."""
    flat = pc.list_flatten(words)
    word_ends = np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(words), 0)))
    parts, token_ends, total = [pa.array([], type=pa.int32())], np.zeros(len(words) + 1, np.int32), 0
    for start in range(0, len(flat), WORDS_AT_ONCE):
        ids = _ids_of_words(flat.slice(start, WORDS_AT_ONCE), definition)
        ended = np.flatnonzero((word_ends > start) & (word_ends <= start + WORDS_AT_ONCE))
        offsets = np.asarray(ids.offsets)
        token_ends[ended + 1] = total + offsets[word_ends[ended] - start]
        total += int(offsets[-1])
        parts.append(ids.flatten())
    found = pa.ListArray.from_arrays(pa.array(token_ends), pa.concat_arrays(parts))
    pa.default_memory_pool().release_unused()  # a worker goes on to other work and would keep the memory
    return found


@lru_cache(maxsize=2)
def pieces_of(definition: str) -> pa.Array:
    """The bytes that each token id stands for."""
    # Byte-level tokenizers spell printable bytes as themselves and the others, in order, from U+0100.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    tokenizer = _tokenizer(definition)
    names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return pa.array([bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
                     for name in names], type=pa.binary())


def decode(ids: pa.ListArray, definition: str) -> pa.Array:
    """The text of each list of ids; bytes that are no valid UTF-8 become replacement characters."""
    pieces = pieces_of(definition).take(pc.list_flatten(ids))
    ends = np.r_[0, np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(ids), 0)))]
    bounds = np.frombuffer(pieces.buffers()[1], dtype=np.int32)[pieces.offset:][ends] if len(pieces) else ends * 0
    joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int32)),
                                                           pieces.buffers()[2] or pa.py_buffer(b"")])
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([one.decode("utf-8", "replace") for one in joined.to_pylist()], type=pa.string())


def token_ids(text: Column, definition: str) -> Column:
    """Token ids (array of int) of a text column; a null or empty text has none."""
    @F.arrow_udf("array<int>")
    def ids(words: pa.Array) -> pa.Array:
        return encode(words, definition)
    # Spark may copy a deterministic function into every expression that uses its result, and so encode again for each.
    return ids.asNondeterministic()(words_of(text, definition))


def text_of(ids: Column, definition: str) -> Column:
    """The text that a column of token ids decodes to."""
    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return decode(lists, definition)
    return text(ids)


def _digests(ids: pa.ListArray, definition: str) -> Iterator[dict[str, object]]:
    """Number of tokens and digests of the ids and of the text they decode to, for each list of ids."""
    flat = np.ascontiguousarray(np.asarray(pc.list_flatten(ids)), dtype="<u4")
    ends = np.r_[0, np.cumsum(np.asarray(pc.list_value_length(ids)))]
    for start, end, text in zip(ends[:-1], ends[1:], decode(ids, definition), strict=True):
        yield {"n_tokens": end - start, "ids_sha256": hashlib.sha256(flat[start:end]).hexdigest(),
               "decoded_sha256": hashlib.sha256(text.as_buffer()).hexdigest()}


def round_trip(text: Column, definition: str) -> Column:
    """Encode a text column and decode it again: a struct of n_tokens, ids_sha256 and decoded_sha256.

    The ids are hashed as little-endian unsigned 32-bit integers and the decoded text in UTF-8. A null text is an empty one.
    """
    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def trip(words: pa.Array) -> pa.Array:
        ends = np.r_[0, np.cumsum(np.asarray(pc.list_value_length(words)))]
        found, start = [], 0
        while start < len(words):  # as many texts at once as hold WORDS_AT_ONCE words, or a longer one alone
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + WORDS_AT_ONCE, side="right")) - 1)
            found += _digests(encode(words.slice(start, stop - start), definition), definition)
            start = stop
        return pa.array(found, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))
    return trip.asNondeterministic()(words_of(text, definition))


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every row of ``docs``, repeated rows included."""
    return docs.select(id_col, token_ids(F.col(text_col), definition).alias("ids"))


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of both show what came out."""
    definition = load_definition(tokenizer_path())
    docs = read(spark, tables_dir, "documents")
    return docs.select("doc_id", round_trip(F.col("text"), definition).alias("found")).select("doc_id", "found.*")
