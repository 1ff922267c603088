"""File operations not provided by DataFrame readers and writers, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        if self._fs.getUri().getScheme() == "file":
            # Hadoop stores a local file's checksum in a sidecar file, which a crash could leave out of sync.
            self._fs = self._fs.getRawFileSystem()

    def exists(self, name: str) -> bool:
        """Check whether a file or directory exists."""
        return self._fs.exists(self._at(name))

    def names(self, name: str, depth: int = 1) -> list[str]:
        """List sorted relative paths ``depth`` levels below a subdirectory. Return an empty list if it is missing."""
        if not self.exists(name):
            return []
        paths = [""]
        for _level in range(depth):
            listings = {
                path: self._fs.listStatus(self._at(f"{name}{path}")) for path in paths
            }
            paths = [
                f"{path}/{status.getPath().getName()}"
                for path, statuses in listings.items()
                for status in statuses
            ]
        return sorted(path.lstrip("/") for path in paths)

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small text file. Return an empty string if it is missing."""
        if not self.exists(name):
            return ""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not exist."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._fs.mkdirs(self._at(new_name).getParent())
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
