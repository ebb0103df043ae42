"""Encode and decode texts with a byte-level BPE tokenizer, using a table of distinct words.

Spark splits the texts into words, and each distinct word in the corpus is tokenized once. Exploding to
one row per occurrence would make the join several times larger than the corpus and skew it on frequent
words. Instead, texts are grouped into dictionary-encoded blocks: each block stores its distinct words,
and each text is stored as indices into that dictionary. The dictionaries are shuffled by word into the
corpus-wide word table, and the resulting token ids are joined back to the blocks and looked up by index.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from claimwright.llm.packing import join_strings, pack, split_strings, unpack
from claimwright.llm.shards import (
    SHARD_BYTES,
    Shards,
    cogroup_shards,
    apply_per_shard,
    unpack_bundles,
    concat_bundles,
)
from claimwright.llm.words import counts_to_offsets

BLOCK_WORDS = 3_000_000

# Split only where the pre-tokenizer is guaranteed to, regardless of its Unicode version: before a run of
# whitespace, and between a letter and a full stop or comma. The tokenizer applies any finer splits itself.
_WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?![^ .,])|\S++)|\s++"
_BLOCK_SCHEMA = "shard int, block long, positions binary, words binary"
_DOCS_PER_BATCH = 256
_WORDS_PER_CALL = 2_048


class BytePairCodec:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

    The file is read on the driver and broadcast to the executors. Special tokens inside a text
    are recognized, none are added, and truncation and padding are disabled.
    """

    def __init__(self, tokenizer_file: str | Path) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        parsed = json.loads(self._definition)
        _validate_word_boundaries(parsed)
        self._pieces = _pieces_by_id(parsed)

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        block_words: int = BLOCK_WORDS,
        shard_bytes: int = SHARD_BYTES,
    ) -> DataFrame:
        """Return the ``keep`` columns and the token ``ids`` of ``text`` for each row, in no particular order.

        Null and empty texts have no ids. Nulls and duplicates in the ``keep`` columns pass through, with one
        output row per input row. Texts are never split across blocks, so a long text can make a block exceed
        ``block_words``. Other columns are ignored, and empty input gives empty output.
        """
        definition = docs.sparkSession.sparkContext.broadcast(self._definition)
        shards = Shards.for_texts(docs, shard_bytes)
        encoder = _ShardEncoder(
            shards, definition, np.min_scalar_type(len(self._pieces)), block_words
        )
        texts = docs.select(
            struct(*keep).alias("row"), coalesce("text", lit("")).alias("text")
        )
        # Sort for determinism: a retried task must build the same blocks.
        pretokenized = texts.sortWithinPartitions(xxhash64("row"), "text").select(
            "row", regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words")
        )
        # Both consumers of the blocks reuse the same shuffle, so the texts are split only once.
        row_schema = texts.schema["row"].dataType
        blocks = pretokenized.mapInArrow(
            encoder.form_blocks,
            StructType.fromDDL(_BLOCK_SCHEMA).add("rows", ArrayType(row_schema)),
        )
        encoded = shards.deliver(
            apply_per_shard(
                shards.deliver(apply_per_shard(blocks, encoder.send_words)),
                encoder.encode_words,
            )
        )
        return cogroup_shards(
            blocks,
            encoded,
            encoder.place_ids,
            row_schema.toNullable().add("ids", ArrayType(IntegerType())),
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace the ``ids`` column with the decoded ``text`` in each row, keeping all other columns.

        Null and empty arrays decode to an empty string, null and unknown ids are skipped, and invalid
        UTF-8 becomes U+FFFD. The id-to-piece table is only as large as the vocabulary, so every task gets
        a full copy and looks up ids locally, without a shuffle or exploding to one row per token.
        """
        # A piece can be a partial character. Spark strings hold arbitrary bytes, so only the full text is validated.
        piece_table = encoded.sparkSession.createDataFrame(
            pa.table({"pieces": [self._pieces]})
        )
        with_vocab = encoded.withColumn(
            "text", piece_table.select(col("pieces").cast("array<string>")).scalar()
        )
        pieces = transform("ids", lambda token_id: get("text", token_id))
        return with_vocab.withColumn(
            "text", make_valid_utf8(concat_ws("", pieces))
        ).drop("ids")


@dataclass(frozen=True)
class _ShardEncoder:
    """The executor-side functions for each step of encoding."""

    shards: Shards
    definition: Broadcast
    id_type: np.dtype
    block_words: int

    def form_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows, lengths, words = [], [], []
        for batch in batches:
            for start in range(0, len(batch), _DOCS_PER_BATCH):
                chunk = batch.slice(start, _DOCS_PER_BATCH)
                # Copy the rows, since a slice would keep the whole batch in memory.
                rows.append(chunk["row"].take(np.arange(len(chunk))))
                lengths += chunk["words"].value_lengths().to_pylist()
                words.append(
                    chunk["words"].flatten().cast(pa.binary()).dictionary_encode()
                )
                if len(lengths) + sum(map(len, words)) >= self.block_words:
                    yield self._block(rows, lengths, words)
                    rows, lengths, words = [], [], []
        if rows:
            yield self._block(rows, lengths, words)

    def send_words(self, shard: int, blocks: pa.Table) -> pa.Table:
        bundles = []
        for block_id, packed in dict(
            zip(blocks["block"].to_pylist(), blocks["words"].to_pylist())
        ).items():
            words = unpack(packed)["words"]
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
                np.uint64,
            )
            join_keys = dict(
                block=np.full(len(words), block_id),
                position=np.arange(len(words), dtype=np.int32),
            )
            bundles.append(
                self.shards.send(
                    "word", shard, self.shards.of_hash(hashes), word=words, **join_keys
                )
            )
        return concat_bundles(*bundles)

    def encode_words(self, shard: int, bundles: pa.Table) -> pa.Table:
        """Tokenize this shard's distinct words and send the token ids to every block that requested them."""
        requests = unpack_bundles(bundles, "word")
        tokenizer = _tokenizer(self.definition.value)
        distinct = requests["word"].dictionary_encode()
        ids = []
        counts = []
        for start in range(0, len(distinct.dictionary), _WORDS_PER_CALL):
            words = (
                distinct.dictionary.slice(start, _WORDS_PER_CALL)
                .view(pa.string())
                .to_numpy(zero_copy_only=False)
            )
            encoding = tokenizer.encode(
                words.tolist(), is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(np.bincount(encoding.word_ids, minlength=len(words)))
        ids_by_word = join_strings(
            np.concatenate(counts) * self.id_type.itemsize, np.array(ids, self.id_type)
        )
        responses = dict(
            block=requests["block"],
            position=requests["position"],
            ids=ids_by_word.take(distinct.indices),
        )
        return self.shards.send(
            "ids", shard, requests["block"] % self.shards.count, **responses
        )

    def place_ids(self, _shard: int, blocks: pa.Table, bundles: pa.Table) -> pa.Table:
        responses = unpack_bundles(bundles, "ids")
        batches = []
        for block_id, rows, packed in zip(
            blocks["block"].to_pylist(), blocks["rows"], blocks["positions"]
        ):
            block = unpack(packed.as_py())
            matches = np.flatnonzero(responses["block"] == block_id)
            sorted_matches = matches[np.argsort(responses["position"][matches])]
            ids_by_word = (
                responses["ids"].take(sorted_matches)
                if len(matches)
                else pa.array([], pa.binary())
            )
            word_offsets = counts_to_offsets(block["lengths"])
            for start in range(0, len(rows), _DOCS_PER_BATCH):
                bounds = word_offsets[start : start + _DOCS_PER_BATCH + 1]
                lengths, data = split_strings(
                    ids_by_word.take(block["positions"][bounds[0] : bounds[-1]])
                )
                offsets = (
                    counts_to_offsets(lengths)[bounds - bounds[0]]
                    // self.id_type.itemsize
                ).astype(np.int32)
                ids = pa.ListArray.from_arrays(
                    offsets, data.view(self.id_type).astype(np.int32)
                )
                passthrough = pa.RecordBatch.from_struct_array(
                    rows.values.slice(start, len(ids))
                )
                batches.append(passthrough.append_column("ids", ids))
        return pa.Table.from_batches(batches)

    def _block(
        self, rows: list[pa.Array], lengths: list[int], words: list[pa.DictionaryArray]
    ) -> pa.RecordBatch:
        """Build a block as a single row, identified by the hash of its dictionary.

        The dictionary is sorted by descending frequency so that the indices compress well.
        """
        unified = pa.chunked_array(words).unify_dictionaries()
        dictionary = unified.chunk(0).dictionary
        indices = np.concatenate([chunk.indices for chunk in unified.chunks])
        order = np.argsort(
            -np.bincount(indices, minlength=len(dictionary)), kind="stable"
        )
        positions = np.argsort(order).astype(np.int32)[indices]
        packed_words = pack({"words": dictionary.take(order)})
        block_id = xxhash.xxh3_64_intdigest(packed_words) >> 1
        return pa.record_batch(
            {
                "shard": pa.array([block_id % self.shards.count], pa.int32()),
                "block": [block_id],
                "positions": [
                    pack({"positions": positions, "lengths": np.array(lengths)})
                ],
                "words": [packed_words],
                "rows": pa.ListArray.from_arrays(
                    [0, len(lengths)], pa.concat_arrays(rows)
                ),
            }
        )


def _validate_word_boundaries(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    uses_default_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not uses_default_split
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
    ):
        raise ValueError(
            "Only byte-level tokenizers without a normalizer or an added space can be applied by word"
        )
    for token in definition["added_tokens"]:
        if token["rstrip"] or re.search(r"[\s.,]", token["content"]):
            raise ValueError(
                f"The added token {token['content']!r} reaches across words"
            )


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 bytes represent themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(unprintable)
    }


def _pieces_by_id(definition: dict) -> list[bytes]:
    """Return the bytes of each token, indexed by token id."""
    token_by_id = {
        token_id: token for token, token_id in definition["model"]["vocab"].items()
    }
    token_by_id |= {
        token["id"]: token["content"] for token in definition["added_tokens"]
    }
    alphabet = _byte_alphabet()
    tokens = (token_by_id.get(token_id, "") for token_id in range(max(token_by_id) + 1))
    return [
        (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]
