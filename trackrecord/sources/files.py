"""Basic file operations for stores, on any file system that Spark can write to."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop file system. Names are relative paths, and an empty name refers to the folder itself."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = (
            self._fs.makeQualified(self._hadoop_path(path)).toString().rstrip("/")
        )

    def locate(self, name: str) -> str:
        """Return the fully qualified path for ``name``."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or folder exists."""
        # Some file systems raise an error when the parent path is a file.
        if name and not self._fs.isDirectory(self._resolve("")):
            return False
        return self._fs.exists(self._resolve(name))

    def sizes(self, name: str = "") -> dict[str, int]:
        """Return the size in bytes of each direct child of a subfolder, excluding marker and hidden files."""
        child_sizes = {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._resolve(name))
        }
        return {
            child: size
            for child, size in child_sizes.items()
            if not child.startswith(("_", "."))
        }

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, draft: str) -> None:
        """Atomically create a small text file by writing to the temporary file ``draft`` and renaming it."""
        stream = self._fs.create(self._resolve(draft), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(
            self._resolve(draft), self._resolve(name)
        ):
            raise FileExistsError(f"{self.locate(name)} was created by another writer")

    def _resolve(self, name: str):
        return self._hadoop_path(self.locate(name))
