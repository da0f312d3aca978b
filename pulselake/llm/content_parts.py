"""The typed parts of a chat message, and a visitor that flattens them into text with placeholders."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}


class PartVisitor(Protocol):
    def visit_text(self, part: "Text") -> None: ...

    def visit_image(self, part: "Image") -> None: ...

    def visit_audio(self, part: "Audio") -> None: ...

    def visit_document(self, part: "Document") -> None: ...


class Text(NamedTuple):
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def parse_part(fields: dict) -> Text | Image | Audio | Document:
    """Build a typed part from `fields`. A missing type defaults to text, and an unknown type to a document."""
    part_type = _PART_TYPES.get(fields["type"] or "text", Document)
    return part_type(*(fields[name] for name in part_type._fields))


@dataclass(frozen=True)
class TokenCosts:
    """Settings that determine how many tokens a model expands each placeholder into."""

    patch_pixels: int = 28
    # Larger images are scaled down to this limit.
    max_image_tokens: int = 4096
    tokens_per_second: int = 25
    tokens_per_page: int = 258
    # Fallback for an attachment whose size is null or not a positive number.
    unknown_size_tokens: int = 256


class Attachment(NamedTuple):
    type: str
    uri: str | None
    # Offset of the placeholder in the text, in code points.
    start: int
    tokens: int


class FlatteningVisitor:
    """Flattens parts, in visit order, into a single string with placeholders and a list of the matching attachments."""

    def __init__(self, escape: Callable[[str], str], costs: TokenCosts):
        self._escape, self._costs = escape, costs
        self._closed, self._open_run = "", []
        self._runs: list[str] = []
        self._attachments: list[Attachment] = []

    def visit_text(self, part: Text) -> None:
        self._open_run.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        def count_patches(*dimensions: int) -> int:
            n_cols, n_rows = (
                math.ceil(pixels / self._costs.patch_pixels) for pixels in dimensions
            )
            return min(n_cols * n_rows, self._costs.max_image_tokens)

        self._attach("image", part.uri, count_patches, part.width, part.height)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            lambda seconds: seconds * self._costs.tokens_per_second,
            part.seconds,
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            lambda pages: pages * self._costs.tokens_per_page,
            part.pages,
        )

    def finish(self) -> tuple[str, list[str], list[Attachment]]:
        """Return the flattened text, the runs of escaped text between its placeholders, and the attachments."""
        self._close_run()
        return self._closed, self._runs, self._attachments

    def _attach(
        self,
        part_type: str,
        uri: str | None,
        cost_fn: Callable[..., float],
        *dimensions: float | None
    ) -> None:
        has_valid_size = all(
            value is not None and 0 < value < 2**31 for value in dimensions
        )
        n_tokens = (
            math.ceil(cost_fn(*dimensions))
            if has_valid_size
            else self._costs.unknown_size_tokens
        )
        self._close_run()
        self._attachments.append(
            Attachment(part_type, uri, len(self._closed), n_tokens)
        )
        self._closed += PLACEHOLDERS[part_type]

    def _close_run(self) -> None:
        # Escape adjacent text parts together, since a control string could be split across them.
        self._runs.append(self._escape("".join(self._open_run)))
        self._closed += self._runs[-1]
        self._open_run = []
