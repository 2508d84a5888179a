"""An encoder that needs no checkpoint and serves as a template for custom encoders."""

from __future__ import annotations

import numpy as np

from framevec.encoders.base import GridEncoder
from framevec.functions.pictures import CELL_SIDE, split_into_cells


class MeanColourEncoder(GridEncoder):
    """Encodes each cell as its mean RGB values, from 0 to 255."""

    dim = 3

    def __init__(self, cell_side: int = CELL_SIDE):
        self.cell_side = cell_side

    def patches(self, images: np.ndarray) -> np.ndarray:
        cells = split_into_cells(images, self.cell_side)
        return cells.reshape(*cells.shape[:3], self.dim, self.cell_side**2).mean(
            axis=-1
        )
