"""Access to shared storage from executor tasks."""

from pyarrow.fs import FileSystem


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI. Only S3 uses a different scheme in Arrow."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
