import base64
import hashlib
import struct

import pytest
import zstandard

from meterlake.llm import warc
from meterlake.llm.warc_format import ArchiveConfig
from meterlake.runtime import create_metadata_df
from meterlake.schemas import BIGINT, STRING, build_schema
from tests.llm.corpora import random_text
from tests.support import assert_rows_equal, records, rows, values

PAGES_SCHEMA = build_schema(
    {"page_id": BIGINT, "url": STRING, "html": STRING, "digest": STRING}
)


def archive(spark, output_dir, input_rows, **overrides):
    pages_df = create_metadata_df(
        spark, [(*row, "extra") for row in input_rows], PAGES_SCHEMA
    )
    warc.write_archive(pages_df, str(output_dir), ArchiveConfig(**overrides))
    return warc.read_archive(spark, str(output_dir))


def make_page(n):
    return (
        n,
        f"https://example.org/{n}",
        f"<html><nav>{random_text('menu')}</nav>{random_text(n, 20)}</html>",
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, no_broadcast
):
    forged_record = "é😀\r\n\r\nWARC/1.1\r\nWARC-Type: forged\r\n\r\n"
    html_by_id = {
        5: forged_record,
        0: forged_record,
        9: forged_record,
        3: None,
        4: "",
        6: random_text(1, 300_000),
        None: forged_record,
    }
    input_rows = [
        (n, "http://a/\r\nX: é" if n else None, html) for n, html in html_by_id.items()
    ]
    refers_to, expected = {5: 0, 9: 0, 4: 3}, []
    for n, url, html in input_rows + input_rows[:2]:
        payload = (html or "").encode()
        record_type = "revisit" if n in refers_to else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        target_uri = "http://a/%0D%0AX:%20%C3%A9" if url else "about:blank"
        stored_payload = None if n in refers_to else payload
        expected.append(
            (
                n,
                len(payload),
                digest,
                record_type,
                refers_to.get(n),
                target_uri,
                stored_payload,
            )
        )
    assert_rows_equal(
        archive(spark, tmp_path / "a", input_rows + input_rows[:2]), expected
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    input_rows = [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    result = archive(spark, tmp_path / "a", input_rows, min_revisit_bytes=3)
    assert dict(rows(result, "page_id", "refers_to")) == {
        0: None,
        1: None,
        2: None,
        3: 2,
    }


def test_file_contains_dictionary_then_one_zstd_frame_per_record(spark, tmp_path):
    input_rows = [make_page(n) for n in range(1500)]
    assert (
        archive(
            spark, tmp_path, input_rows, file_bytes=30_000, training_bytes=60_000
        ).count()
        == 1500
    )
    size_with_dict = size_without_dict = count = 0
    for path in tmp_path.glob("*.warc.zst"):
        content = path.read_bytes()
        magic, length = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        assert magic == 0x184D2A5D and dictionary.dict_id()
        remaining = content[8 + length :]
        size_with_dict = size_with_dict + len(content)
        while remaining:
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and record.count(b"WARC-Record-ID") == 1
            )
            size_without_dict = size_without_dict + len(zstandard.compress(record))
            count = count + 1
    assert count == 1500 and size_with_dict < 0.6 * size_without_dict


def test_ignores_orphan_files_and_detects_truncation(spark, tmp_path):
    result = archive(spark, tmp_path, [make_page(n) for n in range(20)])
    path = next(tmp_path.glob("*.warc.zst"))
    (tmp_path / "lost-attempt.warc.zst").write_bytes(path.read_bytes())
    assert sorted(values(result, "page_id")) == list(range(20))
    path.write_bytes(path.read_bytes()[:-20])
    with pytest.raises(Exception, match="records|cut off"):
        records(warc.read_archive(spark, str(tmp_path)))
    with pytest.raises(FileExistsError):
        archive(spark, tmp_path, [])


@pytest.mark.parametrize("count", [0, 1])
def test_round_trips_empty_and_single_page_input(spark, tmp_path, count):
    assert archive(spark, tmp_path, [(1, None, None)] * count).count() == count
