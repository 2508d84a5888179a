"""Vision encoders and a catalog for looking them up by name."""

from framevec.encoders.base import Encoder, GridEncoder, PackingEncoder, TokenEncoder
from framevec.encoders.catalog import EncoderCatalog

__all__ = ["Encoder", "EncoderCatalog", "GridEncoder", "PackingEncoder", "TokenEncoder"]
