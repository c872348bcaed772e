"""Files that Python tasks read and write themselves, on a mounted folder or in an object store."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyarrow import fs

#: What Hadoop calls the object store that Arrow knows as s3.
S3_SCHEMES = ("s3a://", "s3n://", "s3://")


#: The object store's settings and the environment variables that hold them.
SETTINGS = {
    "access_key": "AWS_ACCESS_KEY_ID",
    "secret_key": "AWS_SECRET_ACCESS_KEY",
    "session_token": "AWS_SESSION_TOKEN",
    "endpoint_override": "AWS_ENDPOINT_URL",
    "region": "AWS_REGION",
}


@dataclass(frozen=True)
class FileAccess:
    """Opens addresses as Spark writes them; made on the driver and carried to the tasks.

    It takes the object store's credentials and endpoint from the driver's environment with it, as
    executors may have none.  They are never written out or shown.
    """

    settings: tuple[tuple[str, str], ...] = field(default_factory=lambda: tuple((name, os.environ[key]) for name, key in SETTINGS.items() if os.environ.get(key)), repr=False)

    def __call__(self, address: str) -> tuple[fs.FileSystem, str]:
        """The file system of an address and the path in it."""
        for scheme in S3_SCHEMES:
            if address.startswith(scheme):
                return fs.S3FileSystem(**dict(self.settings)), address.removeprefix(scheme)
        return fs.FileSystem.from_uri(address)
