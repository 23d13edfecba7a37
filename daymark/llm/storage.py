"""Whole-file I/O from Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from daymark.sources.files import Folder


def resolve_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` for use in tasks, raising if the folder is not empty."""
    folder = Folder(spark, path)
    if folder.has("*"):
        raise FileExistsError(f"{path} is not empty")
    return folder.qualified()


def write_file(folder: str, name: str, content: bytes) -> None:
    """Write a file atomically so that task retries are safe."""
    filesystem, path = fs.FileSystem.from_uri(quote(folder, safe=":/@"))
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(path: str) -> NativeFile:
    filesystem, path = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return filesystem.open_input_file(path)
