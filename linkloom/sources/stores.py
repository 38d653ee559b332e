"""File system access for tasks that cannot use Spark's readers, based on the session's storage settings.

This module has no imports from the package, so Spark can serialize it by value with the task.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Maps Hadoop S3A settings to the equivalent Arrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_SCHEMES = ("s3", "s3a", "s3n")
_HDFS_SCHEMES = ("hdfs", "viewfs")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Store:
    """Connection settings for a file system or bucket."""

    scheme: str = "file"
    authority: str = ""
    options: dict[str, str | bool] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> Store:
        """Create the store for a fully qualified location, failing fast if its scheme is unsupported."""
        scheme, _, rest = location.partition(":")
        authority = rest.split("/")[2] if rest.startswith("//") else ""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        if scheme in _S3_SCHEMES:
            global_settings, bucket_settings = map(
                hadoop_conf.getPropsWithPrefix,
                ("fs.s3a.", f"fs.s3a.bucket.{authority}."),
            )
            settings = {**global_settings, **bucket_settings}
            options = {
                option: settings[name]
                for name, option in _S3_OPTIONS.items()
                if settings.get(name)
            }
            anonymous = (
                settings.get("aws.credentials.provider", "")
                .strip()
                .endswith("AnonymousAWSCredentialsProvider")
            )
            return cls(
                scheme,
                authority,
                options | {"anonymous": anonymous and "access_key" not in options},
            )
        if scheme in _HDFS_SCHEMES:
            return cls(
                scheme,
                authority,
                dict(hadoop_conf.getValByRegex(r"^(dfs|fs\.viewfs)\.")),
            )
        if scheme not in ("file", "gs"):
            raise ValueError(
                f"tasks cannot open files of the scheme {scheme!r}: {location}"
            )
        return cls(scheme, authority)

    @cached_property
    def fs(self) -> pyarrow.fs.FileSystem:
        """The Arrow file system, created lazily in each task."""
        if self.scheme in _S3_SCHEMES:
            return pyarrow.fs.S3FileSystem(**self.options)
        if self.scheme in _HDFS_SCHEMES:
            return pyarrow.fs.HadoopFileSystem(
                f"{self.scheme}://{self.authority}", 0, extra_conf=self.options
            )
        return (
            pyarrow.fs.GcsFileSystem()
            if self.scheme == "gs"
            else pyarrow.fs.LocalFileSystem()
        )

    def path(self, location: str) -> str:
        """Convert a Hadoop-style location to a path in :attr:`fs`."""
        path = location.removeprefix(f"{self.scheme}:").removeprefix(
            f"//{self.authority}"
        )
        return (
            path if self.scheme in ("file", *_HDFS_SCHEMES) else self.authority + path
        )
