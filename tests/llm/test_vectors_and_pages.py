"""Vectors and web pages against brute-force versions; all content is made up for the tests."""

import base64
import gzip
import hashlib
import io

import numpy as np
import pytest

from barlake.llm import embedding_dedup, queries, warc


@pytest.mark.parametrize("options", [{}, {"block_rows": 15, "most_centres": 16}])
def test_linked_vectors(spark, options):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8) * draw.choice([0, 0.1, 0.35])).tolist(), i % 2) for i in range(120)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7, [1.0] * 3]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, rows[0][1], None), rows[0]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, centre string, far int")
    found = {r["vec_id"]: r for r in embedding_dedup.linked_vectors(table, **options).collect()}
    assert len(found) == len(rows) - 1
    unit = np.array([r[1] for r in rows[:120]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2) & ~np.eye(120, dtype=bool)
    root = np.arange(120)
    for _ in range(120):
        root = np.minimum(root, np.where(near, root, 999).min(1))
    for i in range(120):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (near[i].sum(), root[i], root[i] == i)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in [*range(200, 207), 300])
    assert near.sum() > 100 and embedding_dedup.linked_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("options", [{}, {"block_rows": 2, "most_centres": 16}])
def test_very_small_and_large_components(spark, options):
    rows = [(i, [size, 2 * size, -size], 0) for i, size in enumerate([1e-170, 1e170, 1.0, 3e-300])] + [(9, [1e-170, 0.0, 0.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long")
    found = {r["vec_id"]: r["n_links"] for r in embedding_dedup.linked_vectors(table, **options).collect()}
    assert found == {0: 3, 1: 3, 2: 3, 3: 3, 9: 0}


def test_archives_give_back_every_page(spark):
    html = {5: "<p>ä</p>", 2: "<p>ä</p>", 3: None, 4: "", 7: "a\r\n\r\nb\r\n\r\n", 8: "x" * 400_000, 9: "<p>ä</p>"}
    table = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i} b\r\n", t, "x") for i, t in html.items()],
                                  "page_id long, url string, html string, digest string")
    index = warc.normalise(spark, warc.write_pages(table, "2027-01-01T00:00:00Z", revisit_bytes=1))
    found = {int(r["record_id"][10:-1]): r for r in warc.read_records(index).collect()}
    assert len(found) == len(html)
    for i, text in html.items():
        data, r = (text or "").encode(), found[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        revisits = i in (5, 9)
        assert (r["record_type"], r["refers_to"]) == (("revisit", "<urn:page:2>") if revisits else ("response", None))
        assert r["payload"] == (None if revisits else data)
    assert warc.read_records(warc.normalise(spark, warc.write_pages(table.where("false"), "2027-01-01T00:00:00Z"))).count() == 0


def test_records_of_one_stream_and_of_many():
    records = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in (b"", b"a\r\n\r\nb", b"c" * 9000)]
    assert list(warc.inflated_records(io.BytesIO(gzip.compress(b"".join(records))), 100)) == records
    assert list(warc.inflated_records(io.BytesIO(b"".join(map(gzip.compress, records))), 7)) == records
    with pytest.raises(ValueError):
        list(warc.inflated_records(io.BytesIO(gzip.compress(records[1][:-5]))))


def test_pages_without_an_id_and_repeated_pages(spark, tmp_path):
    rows = [(None, "u", "same"), (4, None, "same"), (4, None, "same"), (9, "u", "same"), (None, "u", "alone"), (5, "u", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found) == [
        ("4", 4, "response", None), ("4", 4, "response", None), ("5", 0, "response", None),
        ("9", 4, "revisit", 4), ("None", 4, "revisit", 4), ("None", 5, "response", None),
    ]
