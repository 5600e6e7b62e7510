"""File system operations that Spark's readers and writers lack, such as markers and listings."""

from pyspark.sql import SparkSession


class Location:
    """A path on any Hadoop file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop_class("fs.Path")(path)
        self._fs = self._path.getFileSystem(self._configuration)

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Hadoop readers."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        paths = self._hadoop_class("fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        if not paths:
            return []
        # Fetch a single `{path,path}` string: one Py4J call per entry is slow for large listings.
        listing = self.spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        )

    def modified_at(self) -> float:
        """Return the modification time in seconds since the Unix epoch."""
        return self._fs.getFileStatus(self._path).getModificationTime() / 1000

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the number of files under this directory and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._path)

    def create_new(self) -> bool:
        """Create an empty file if none exists, and return whether this call created it."""
        return self._fs.createNewFile(self._path)

    def touch(self) -> None:
        self._fs.create(self._path, True).close()

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it doesn't exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file atomically, by writing a hidden temp file and renaming it."""
        temp_name = f"_{self._path.getName()}.draft"
        temp_path = self._hadoop_class("fs.Path")(self._path.getParent(), temp_name)
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        rename_option = self._hadoop_class("fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        context = self._hadoop_class("fs.FileContext").getFileContext(
            self._fs.getUri(), self._configuration
        )
        context.rename(
            self._fs.makeQualified(temp_path),
            self._fs.makeQualified(self._path),
            options,
        )

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"can't move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in this run."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)
