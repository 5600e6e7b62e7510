"""Version metadata that identifies the inputs a stored dataset was built from."""

import hashlib
import json
from dataclasses import asdict, dataclass, field

from pendopo import __version__


def digest(*dependencies: object) -> str:
    return hashlib.sha256(repr([__version__, *dependencies]).encode()).hexdigest()


@dataclass(frozen=True)
class Version:
    """A dataset version. Equal versions have identical rows, apart from audit timestamps.

    `origin` fingerprints every dependency except the pipeline's loads. The dataset includes the
    loads before `next_load`. Loads from `whole_up_to` onward are stored in their own subfolders.
    """

    origin: str
    next_load: int = 0
    whole_up_to: int = field(default=0, compare=False, repr=False)
    stamped_at: str = field(default="", compare=False, repr=False)

    @classmethod
    def parse(cls, text: str | None) -> "Version | None":
        """Parse a serialized version, or return None if it isn't in the current format."""
        return cls(**json.loads(text)) if text and text.startswith("{") else None

    def as_text(self) -> str:
        return json.dumps(asdict(self))

    @property
    def stamped_on(self) -> str:
        return self.stamped_at.partition(" ")[0]
