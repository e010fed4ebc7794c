import hashlib
import random
import shutil
import struct
import zlib
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import random_text
from wiretone.llm import byte_bpe, queries
from wiretone.llm.checksums import crc32c, masked_crc32c
from wiretone.llm.token_counts import count_tokens, open_cache
from wiretone.llm.token_records import (
    frame_records,
    read_index,
    read_records,
    unframe_records,
    write_records,
)
from wiretone.llm.tokenizing import tokenizer_path
from wiretone.session import temporary_settings


@pytest.fixture(scope="module")
def tricky_rows(odd_rows):
    """Return the edge-case rows plus long words and random mixes of whitespace and characters."""
    rng = random.Random(0)
    whitespace = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000"
    fragments = [*whitespace, *"àéß…東🙂aZ9.'", " ", "'s", "<|endoftext|>"]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ]
    long_words = [
        "".join(rng.choices("aehnst", k=n)) for n in (17, 100, 512, 513, 20_000)
    ]
    return odd_rows + list(enumerate(mixed_texts + long_words, 200))


@pytest.fixture(scope="module")
def store(spark, docs, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("records") / "a store"
    rows = [(n * 37 % 101, random_text(n, n)) for n in range(101)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_records(docs(rows), str(store_dir), tokenizer_path(queries.TOKENIZER), 2)
    return store_dir


def reference_token_ids(tokenizer_name, texts):
    texts = [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(tokenizer_name)).encode(
            texts
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


class TestByteLevelBpe:
    @pytest.mark.parametrize(
        "name, pattern",
        [
            (queries.RANKS, byte_bpe.SPLIT_PATTERN),
            ("byte_bpe_multi_50k.tiktoken", r"(\S+) ?|\s"),
        ],
    )
    def test_encoding_matches_tiktoken_and_round_trips(
        self, docs, tricky_rows, name, pattern
    ):
        path = tokenizer_path(name)
        encode = brute_force.load_tiktoken_encoding(path, pattern).encode_ordinary
        expected = [
            (n, encode(text or ""), (text or "").encode()) for n, text in tricky_rows
        ]
        encoded = byte_bpe.encode(docs(tricky_rows), path, pattern)
        assert_rows_equal(byte_bpe.decode(encoded, path), expected)

    def test_pretokenization_matches_tiktoken_for_every_code_point(self, table):
        # The "'s" suffix is a separate pre-token after a letter or digit, but not after a symbol.
        code_points = [code for code in range(0x110000) if not 0xD800 <= code < 0xE000]
        rows = [
            (n, "".join(f"{chr(code)}'s" for code in code_points[n::512]))
            for n in range(512)
        ]
        ranks_path = tokenizer_path(queries.RANKS)
        reference_encode = brute_force.load_tiktoken_encoding(
            ranks_path
        ).encode_ordinary
        encoded = byte_bpe.encode(table("doc_id long, text string", *rows), ranks_path)
        actual_ids = encoded.toArrow().sort_by("doc_id")["ids"]
        assert [
            n
            for n, text in rows
            if actual_ids[n].values.to_pylist() != reference_encode(text)
        ] == []

    def test_replaces_invalid_utf8_bytes(self, table):
        path = tokenizer_path(queries.RANKS)
        # Synthetic text with a deliberately invalid UTF-8 byte.
        corrupted_df = table("doc_id int, text binary", (1, b"a\xffb")).withColumn(
            "text", F.col("text").cast("string")
        )
        decoded = (
            byte_bpe.decode(byte_bpe.encode(corrupted_df, path), path).first().decoded
        )
        assert decoded == "a\ufffdb".encode()

    def test_null_ids_unknown_ids_and_empty_table(self, docs, table):
        path = tokenizer_path(queries.RANKS)
        schema = "doc_id long, ids array<int>"
        assert collect_sorted_rows(byte_bpe.decode(table(schema, (1, None)), path)) == [
            (1, [], b"")
        ]
        assert byte_bpe.decode(byte_bpe.encode(docs([]), path), path).isEmpty()
        with pytest.raises(PythonException):
            byte_bpe.decode(table(schema, (1, [99_999])), path).collect()

    def test_job(self, spark, sample_dir, sample_rows):
        encode = brute_force.load_tiktoken_encoding(
            tokenizer_path(queries.RANKS)
        ).encode_ordinary
        expected = []
        for doc_id, text in sample_rows("documents", "doc_id", "text"):
            ids = encode(text)
            hash_inputs = (" ".join(map(str, ids)), text)
            digests = (
                hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
            )
            expected.append((doc_id, len(ids), *digests))
        assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)


class TestTokenCounts:
    @pytest.mark.parametrize(
        "name", [queries.TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
    )
    def test_counts_match_reference_tokenizer(self, docs, tricky_rows, tmp_path, name):
        ids = reference_token_ids(name, [text for _, text in tricky_rows])
        expected = [
            (doc_id, len((text or "").encode()), len(token_ids), False)
            for (doc_id, text), token_ids in zip(tricky_rows, ids)
        ]
        assert_rows_equal(
            count_tokens(docs(tricky_rows), tokenizer_path(name), str(tmp_path)),
            expected,
        )

    def test_encodes_only_distinct_cache_misses(self, spark, docs, table, tmp_path):
        def collect_counts(rows, tokenizer_name=queries.TOKENIZER):
            counts = count_tokens(
                docs(rows), tokenizer_path(tokenizer_name), str(tmp_path)
            )
            return collect_sorted_rows(counts.drop("n_bytes"))

        cache = open_cache(spark, str(tmp_path))
        assert collect_counts([]) == []
        collect_counts([(1, "a b"), (1, "a b"), (2, "a b"), (3, None), (4, "")])
        assert cache.read().count() == 2

        # Seed the cache with a fake count to verify that cache hits are not re-encoded.
        fake_entry = (
            cache.read().first().tokenizer,
            hashlib.sha256(b"planted").digest(),
            99,
        )
        cache.append(table(cache.schema, fake_entry), cache.version() + 1)
        rows = [(5, "a b"), (6, "new"), (7, "planted")]
        assert collect_counts(rows) == [(5, 2, True), (6, 1, False), (7, 99, True)]
        assert collect_counts(rows[:1], "piece_bpe_32k.model") == [(5, 2, False)]
        assert cache.read().count() == 5

    def test_job(self, spark, sample_dir, sample_rows):
        rows = sample_rows("documents", "doc_id", "text")
        counts = map(
            len, reference_token_ids(queries.TOKENIZER, [text for _, text in rows])
        )
        expected = [
            (doc_id, len(text.encode()), n, n > 1024)
            for (doc_id, text), n in zip(rows, counts)
        ]
        assert_rows_equal(
            queries.token_counts(spark, sample_dir).drop("cached"), expected
        )


class TestTokenRecords:
    def test_checksums(self):
        def bitwise_crc32c(message):
            crc = 0xFFFFFFFF
            for byte in message:
                crc ^= byte
                for _ in range(8):
                    crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
            return crc ^ 0xFFFFFFFF

        messages = [
            random.Random(n).randbytes(n) for n in (*range(70), 1020, 1021, 20_000)
        ]
        assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))
        # Test vectors from RFC 3720 and the CRC catalogues.
        assert crc32c([b"123456789", bytes(32)]).tolist() == [0xE3069283, 0x8A9136AA]
        assert masked_crc32c([b""]) == [0xA282EAD8]

    def test_detects_truncation_and_bit_flips_at_every_offset(self):
        (record,) = frame_records([b"payload"])
        assert unframe_records([record]) == [b"payload"]
        for offset in range(len(record)):
            for corrupted in (
                record[:offset],
                record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
            ):
                with pytest.raises(ValueError):
                    unframe_records([corrupted])

    def test_records_are_sorted_and_match_index_offsets(self, spark, store):
        files = sorted((store / "records").iterdir())
        locations = []
        for file in files:
            data, offset = file.read_bytes(), 0
            while offset < len(data):
                length, _, doc_id = struct.unpack_from("<QIq", data, offset)
                locations.append((doc_id, file.name, offset, length + 16))
                offset += length + 16
        assert len(files) > 1
        assert [doc_id for doc_id, *_ in locations] == list(range(101))
        assert_rows_equal(
            read_index(spark, str(store)).drop("start", "n_tokens"), locations
        )

    def test_shuffled_reads(self, spark, store):
        unshuffled, shuffled, same_seed, other_seed = (
            read_records(spark, str(store), seed).collect() for seed in (None, 1, 1, 2)
        )
        lengths = [len(row.ids) for row in unshuffled]
        assert [row.start for row in unshuffled] == [0, *accumulate(lengths[:-1])]
        assert unshuffled != shuffled == same_seed != other_seed
        assert sorted(shuffled) == sorted(other_seed) == unshuffled

    def test_ignores_orphaned_files_but_raises_on_corruption(
        self, spark, store, tmp_path
    ):
        store_copy = shutil.copytree(store, tmp_path / "copy")
        file = min((store_copy / "records").iterdir())
        file.with_name("000000000-lost.rec").write_bytes(file.read_bytes()[:-3])
        assert read_records(spark, str(store_copy)).count() == 101
        file.write_bytes(file.read_bytes()[:-3])
        with pytest.raises(PythonException, match="damaged"):
            read_records(spark, str(store_copy)).collect()

    def test_edge_case_rows_and_token_ids_above_uint16(
        self, spark, docs, tricky_rows, tmp_path
    ):
        write_records(
            docs(tricky_rows), str(tmp_path), tokenizer_path(queries.TOKENIZER), 70_000
        )
        ids = reference_token_ids(queries.TOKENIZER, [text for _, text in tricky_rows])
        expected = [
            (doc_id, [*token_ids, 70_000])
            for (doc_id, _), token_ids in zip(tricky_rows, ids)
        ]
        assert_rows_equal(read_records(spark, str(tmp_path)).drop("start"), expected)

    def test_empty_table_and_existing_store(self, spark, docs, tmp_path):
        write_args = (docs([]), str(tmp_path), tokenizer_path(queries.TOKENIZER), 2)
        write_records(*write_args)
        assert read_records(spark, str(tmp_path)).isEmpty()
        with pytest.raises(FileExistsError):
            write_records(*write_args)

    def test_job(self, spark, sample_dir, sample_rows):
        rows = sorted(sample_rows("documents", "doc_id", "text"))
        expected = []
        start = 0
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(queries.TOKENIZER, [t for _, t in rows])
        ):
            packed = struct.pack(f"<{len(ids) + 1}I", *ids, 2)
            expected.append((doc_id, start, len(ids) + 1, zlib.crc32(packed)))
            start += len(ids) + 1
        assert_rows_equal(queries.stored_token_records(spark, sample_dir), expected)
