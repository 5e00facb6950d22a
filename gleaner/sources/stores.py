"""Filesystem access from Python tasks, using the session's Hadoop configuration."""

import json
from collections.abc import Mapping
from urllib.parse import SplitResult, unquote, urlsplit

import pyarrow.fs
from pyspark.sql import SparkSession

from gleaner.storage import get_hadoop_conf

# S3A credential providers that get keys from the configuration, the environment or the instance's
# IAM role. Arrow supports the same sources.
_SUPPORTED_CREDENTIAL_PROVIDERS = (
    "SimpleAWSCredentialsProvider",
    "TemporaryAWSCredentialsProvider",
    "AnonymousAWSCredentialsProvider",
    "EnvironmentVariableCredentialsProvider",
    "IAMInstanceCredentialsProvider",
)


def get_filesystem_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's Hadoop settings for S3 and HDFS as a dict that can be sent to tasks."""
    settings = get_hadoop_conf(spark).getValByRegex(
        r"^(fs\.s3a|dfs|hadoop\.security)\."
    )
    mapper = spark._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    return json.loads(mapper.writeValueAsString(settings))


def is_arrow_accessible(uri: str, settings: Mapping[str, str]) -> bool:
    """Return whether ``resolve_arrow_path`` supports this Hadoop URI's scheme and credentials."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "s3a":
        return parsed_uri.scheme in ("", "file", "hdfs")
    providers = (
        _s3_setting(parsed_uri, settings, "aws.credentials.provider") or ""
    ).replace(",", " ")
    uses_keystore = any(
        name.endswith("security.credential.provider.path") for name in settings
    )
    return not uses_keystore and all(
        name.endswith(_SUPPORTED_CREDENTIAL_PROVIDERS) for name in providers.split()
    )


def resolve_arrow_path(
    uri: str, settings: Mapping[str, str]
) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path for use inside a task."""
    parsed_uri = urlsplit(uri)
    path = unquote(parsed_uri.path)
    if parsed_uri.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), path
    if parsed_uri.scheme == "hdfs":
        host = f"hdfs://{parsed_uri.netloc}" if parsed_uri.netloc else "default"
        return (
            pyarrow.fs.HadoopFileSystem(host, port=0, extra_conf=dict(settings)),
            path,
        )
    if parsed_uri.scheme == "s3a":
        return (
            pyarrow.fs.S3FileSystem(**_s3_options(parsed_uri, settings)),
            parsed_uri.netloc + path,
        )
    raise ValueError(f"Only Hadoop can open {uri}")


def _s3_options(parsed_uri: SplitResult, settings: Mapping[str, str]) -> dict:
    def get_setting(name: str) -> str | None:
        return _s3_setting(parsed_uri, settings, name)

    return {
        "access_key": get_setting("access.key"),
        "secret_key": get_setting("secret.key"),
        "session_token": get_setting("session.token"),
        "anonymous": not get_setting("access.key")
        and "Anonymous" in (get_setting("aws.credentials.provider") or ""),
        "region": get_setting("endpoint.region"),
        "endpoint_override": get_setting("endpoint"),
        "scheme": (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        ),
        "force_virtual_addressing": get_setting("path.style.access") != "true",
    }


def _s3_setting(
    parsed_uri: SplitResult, settings: Mapping[str, str], name: str
) -> str | None:
    return settings.get(f"fs.s3a.bucket.{parsed_uri.netloc}.{name}") or settings.get(
        f"fs.s3a.{name}"
    )
