"""Web archives, and an audit that finds damage in a copy.

Records are hashed, and so are ranges of them in file order, each level of
ranges from the one below, up to one root for each file. Two copies with equal
roots are equal. Where roots differ, only the ranges that differ are looked
into, down to the damaged records. A range begins at a record whose id has a
suitable checksum, so a longer, missing or added record leaves all other ranges
as they were.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.common import stage

#: A range begins at about one record in so many, on each level from the records up.
RANGE_RECORDS = (32, 1024, 32768)
_START = b"WARC/1.0\r\n"
_END = b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, date: str) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as compressed WARC files.

    Each partition becomes one file. ``date`` is the time of capture, such as
    ``2025-01-31T12:00:00Z``. A null page is an empty record; one without
    an id gets the checksum of its html as id.
    """
    html = F.coalesce("html", F.lit(""))
    record_id = F.coalesce(F.concat(F.lit("page:"), F.col("page_id").cast("string")), F.concat(F.lit("sha256:"), F.sha2(html, 256)))
    pages.select(F.concat(
        F.lit(f"{_START.decode()}WARC-Type: resource\r\nWARC-Record-ID: <urn:"), record_id,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html), F.lit(_END.decode()), html,
    ).alias("value")).write.option("lineSep", _END.decode()).option("compression", "gzip").text(folder)


def records_of(file: BinaryIO) -> Iterator[tuple[int, bytes, bytes]]:
    """Offset, header and content of each record of an unpacked archive.

    Content is as long as its header says; if no record follows there, it goes
    on to the next line that begins one. What can't be unpacked is left out.
    """
    try:
        offset, line = 0, file.readline()
        while line:
            header = line
            while (line := file.readline()) not in (b"\r\n", b""):
                header += line
            length = re.search(rb"(?im)^Content-Length:\s*(\d+)", header)
            content = file.read(int(length[1])) if length else b""
            rest = b""
            while (line := file.readline()) and line != _START:
                rest += line
            yield offset, header, content + rest.removesuffix(_END)
            offset += len(header) + 2 + len(content) + len(rest)
    except (EOFError, OSError, zlib.error):
        return


def _scan(with_content: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, packed in zip(batch.file, batch.content):
                source = io.BytesIO(packed)
                ranges, rows, size = [""] * len(RANGE_RECORDS), [], 0
                for offset, header, content in records_of(gzip.GzipFile(fileobj=source) if packed[:2] == b"\x1f\x8b" else source):
                    record_id, url = (m[1].decode("utf-8", "replace") if (m := re.search(rb"(?im)^%s:\s*(.*?)\s*$" % field, header)) else None
                                      for field in (b"WARC-Record-ID", b"WARC-Target-URI"))
                    digest = hashlib.sha256(header + content).hexdigest()
                    record_id = record_id or digest
                    checksum = zlib.crc32(record_id.encode())
                    ranges = [record_id if checksum % n == 0 else old for n, old in zip(RANGE_RECORDS, ranges)]
                    rows.append((name, offset, digest, record_id, url, ranges, content if with_content else None))
                    size += len(content) if with_content else 200
                    if size > 1 << 24:
                        yield pd.DataFrame(rows, columns=_COLUMNS)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=_COLUMNS)
    return run


_COLUMNS = ["file", "offset", "digest", "record_id", "url", "ranges", "content"]


def read_warc(spark: SparkSession, folder: str, with_content: bool = False) -> DataFrame:
    """Records of the WARC files in a folder.

    Returns ``file`` (its name, without what Spark adds to tell runs apart),
    ``offset`` (bytes before the record, unpacked), ``digest``, ``record_id``, ``url``,
    (its digest, if it has none), the ``ranges`` it lies in and, if asked for, its ``content`` in bytes. A task
    holds one packed file and a few of its records.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(folder)
    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    return files.select(name.alias("file"), "content").mapInPandas(
        _scan(with_content), "file string, offset long, digest string, record_id string, url string, ranges array<string>, content binary")


def _joined(order: str) -> Column:
    """Digest of the digests of a range, in order."""
    parts = F.array_sort(F.collect_list(F.struct(order, "digest")))
    return F.sha2(F.array_join(F.transform(parts, lambda x: x.digest), " "), 256)


def hash_ranges(records: DataFrame) -> DataFrame:
    """Hash tree of each file: ``level``, ``file``, ``path`` and ``digest``.

    A path names a node by the ranges around it, from the widest on. Level 0
    holds the records, by their id; records that share one are hashed together.
    """
    top = len(RANGE_RECORDS)
    path = F.concat(F.reverse("ranges"), F.array("record_id"))
    levels = [records.select("file", path.alias("path"), "digest", "offset")]
    for level in range(top + 1):
        levels.append(stage(levels[-1].groupBy("file", F.slice("path", 1, top - level).alias("path"))
                            .agg(_joined("offset").alias("digest"), F.min("offset").alias("offset")), "ranges"))
    return reduce(DataFrame.union, (rows.select(F.lit(i).alias("level"), "file", "path", "digest", "offset") for i, rows in enumerate(levels)))


def damaged_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two copies of an archive differ.

    Both are results of ``read_warc``. Returns ``file``, ``record_id``, ``offset`` in
    the first copy (or the second, where the first lacks the record) and the
    digest in each copy, null where a copy has no such record. Records of a
    file that share an id give one row, with all their digests. Equal or empty
    copies give no row.
    """
    trees = [hash_ranges(stage(x.drop("content", "url"), "records")) for x in (first, second)]
    differing = None
    for level in range(len(RANGE_RECORDS) + 1, -1, -1):
        nodes = [tree.where(F.col("level") == level) for tree in trees]
        if differing is not None:
            wanted = differing.select("file", F.col("path").alias("above"))
            nodes = [x.withColumn("above", F.slice("path", 1, F.size("path") - 1)).join(wanted, ["file", "above"], "left_semi") for x in nodes]
        if level == 0:  # where a range begins at another record now, the others in it have only moved
            nodes = [x.groupBy("file", F.slice("path", -1, 1).alias("path")).agg(
                F.array_join(F.sort_array(F.collect_list("digest")), " ").alias("digest"), F.min("offset").alias("offset")) for x in nodes]
        a, b = (x.select("file", "path", F.col("digest").alias(f"{name}_digest"), F.col("offset").alias(name))
                for x, name in zip(nodes, ("first", "second")))
        differing = stage(a.join(b, ["file", "path"], "full").where("NOT first_digest <=> second_digest"), "differing")
    return differing.select("file", F.coalesce("first", "second").alias("offset"), F.col("path")[0].alias("record_id"),
                            "first_digest", "second_digest")
