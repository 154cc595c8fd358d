"""Answers of a delivery run, kept one by one in a shared folder while its tasks still run.

Spark writes a task's rows only when the task ends.  A task that fails after a
few calls would send them again when it is repeated, so the calling task stores
every answer itself, as one small file per request, and looks there first.  The
call quota bounds the number of files.
"""

from __future__ import annotations

import hashlib
import json
import re

from pyarrow import fs


class AnswerStore:
    """Logged attempts by request id under one folder, given as a path or URL of a store that Arrow opens."""

    def __init__(self, folder: str):
        url = re.sub("^s3[an]://", "s3://", folder)
        self.files, self.folder = (fs.FileSystem.from_uri(url) if re.match("^[a-z0-9]+:", url)
                                   else (fs.LocalFileSystem(), url))
        self.files.create_dir(self.folder, recursive=True)

    def path(self, request_id: str) -> str:
        return f"{self.folder}/{hashlib.sha256(request_id.encode()).hexdigest()}"

    def attempts(self, request_id: str) -> list[dict]:
        """The attempts made so far for a request, none if it was never answered."""
        path = self.path(request_id)
        if self.files.get_file_info(path).type == fs.FileType.NotFound:
            return []
        with self.files.open_input_stream(path) as stream:
            return json.loads(stream.read())

    def keep(self, request_id: str, attempts: list[dict]) -> None:
        """Replace a request's attempts; a stop leaves either the old or the new ones."""
        path = self.path(request_id)
        with self.files.open_output_stream(path + ".new") as stream:
            stream.write(json.dumps(attempts).encode())
        self.files.move(path + ".new", path)
