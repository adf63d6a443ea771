"""Downloads: the executors copy files from their addresses straight to storage."""

from __future__ import annotations

import posixpath
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tripstack.sinks.files import is_safe_key, open_filesystem

# Shipped with the task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK = 1 << 20
"""Bytes of a file that a worker holds while it copies it to storage."""

DOWNLOADS = "object_key string, url string, status string, bytes bigint, error string"


def copy_to(location: str, out, timeout: float) -> int:
    """Copy what ``location`` holds to an open file in chunks and return its length.

    HTTP addresses are requested once; any other is a path on a file system. An
    answer other than 200, or one that ends early, raises.
    """
    import contextlib
    import urllib.request

    expected, copied = None, 0
    with contextlib.ExitStack() as stack:
        if location.lower().startswith(("http://", "https://")):
            source = stack.enter_context(urllib.request.urlopen(location, timeout=timeout))
            if source.status != 200:
                raise OSError(f"HTTP {source.status}")
            expected = source.headers.get("Content-Length")
        else:
            fs, place = open_filesystem(location)
            source = stack.enter_context(fs.open_input_stream(place))
        while chunk := source.read(CHUNK):
            copied += out.write(chunk)
    if expected is not None and copied != int(expected):
        raise OSError(f"got {copied} of {expected} bytes")
    return copied


def download_files(wanted: DataFrame, root_uri: str, timeout: float = 60.0) -> DataFrame:
    """Copy files from their addresses to ``root_uri``/object_key, chunk by chunk.

    ``wanted`` has object_key, url, turn and location, where the url's file can be
    had (null: nowhere). Of several urls for one key the first by ``turn`` that
    can be had is stored, and the later ones are not requested. Returns one row
    per request: object_key, url, status (landed or failed), bytes and error.

    A file gets its name once it is complete and never replaces an object: one
    that is there by then was stored by an earlier attempt of the same task.
    """

    def run(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        fs, base = open_filesystem(root_uri)
        landed = None
        for pdf in batches:
            done = []
            for key, url, location in zip(pdf["object_key"], pdf["url"], pdf["location"]):
                if key == landed:
                    continue
                size, error, temp = None, None, None
                try:
                    if not is_safe_key(key):
                        raise ValueError("unsafe object key")
                    if not isinstance(location, str):
                        raise FileNotFoundError("no such file")
                    target = posixpath.join(base, key)
                    folder = posixpath.dirname(target)
                    fs.create_dir(folder, recursive=True)
                    temp = posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
                    with fs.open_output_stream(temp) as out:
                        size = copy_to(location, out, timeout)
                    if fs.get_file_info(target).type == pafs.FileType.NotFound:
                        fs.move(temp, target)
                        temp = None
                    landed = key
                except Exception as e:  # every request comes back as a row
                    size, error = None, f"{type(e).__name__}: {e}"
                if temp and fs.get_file_info(temp).type != pafs.FileType.NotFound:
                    fs.delete_file(temp)
                done.append((key, url, "failed" if error else "landed", size, error))
            frame = pd.DataFrame(done, columns=["object_key", "url", "status", "bytes", "error"])
            yield frame.astype({"bytes": "Int64"})

    ordered = wanted.repartition("object_key").sortWithinPartitions("object_key", "turn")
    return ordered.select("object_key", "url", "location").mapInPandas(run, DOWNLOADS)
