"""Encoders that run a pretrained model from a checkpoint path, in 16-bit precision on a GPU.

Their libraries are imported lazily on the executors, when the first task needs the model. Each
Python worker caches the model for later tasks, until a task requests a different one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from framevec.encoders.base import (
    GridEncoder,
    PackingEncoder,
    TokenEncoder,
    get_task_device,
)
from framevec.functions.pictures import channels_first, normalise
from framevec.sources.folder import open_file_system


@lru_cache(maxsize=1)
def _load_cached(loader, *arguments):
    return loader(*arguments)


def _load_onnx(path: str, device: str):
    import onnxruntime

    providers = ["CPUExecutionProvider"]
    if device.startswith("cuda"):
        if "CUDAExecutionProvider" not in onnxruntime.get_available_providers():
            raise RuntimeError(f"this build of ONNX Runtime cannot use {device}")
        providers.insert(0, ("CUDAExecutionProvider", {"device_id": device[5:] or "0"}))
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    fs, file_path = open_file_system(path)
    with fs.open_input_file(file_path) as checkpoint:
        return onnxruntime.InferenceSession(
            checkpoint.read(), options, providers=providers
        )


@dataclass
class OnnxGridEncoder(GridEncoder):
    """An ONNX model mapping ``[n, 3, height, width]`` inputs in [-1, 1) to ``[n, dim, rows, cols]``.

    Runs in half precision if the model declares a float16 input. Images with a height or width
    below ``patch_size`` produce an empty grid.
    """

    path: str
    devices: Sequence[str] = ()
    patch_size: int = 1

    def load(self) -> str:
        device = get_task_device(
            [name for name in self.devices if name.startswith("cuda")]
        )
        self._session = _load_cached(_load_onnx, self.path, device)
        return device

    def patches(self, images: np.ndarray) -> np.ndarray:
        if min(images.shape[1:3]) < self.patch_size:
            return np.empty((len(images), 0, 0, 0))
        (input_spec,) = self._session.get_inputs()
        dtype = np.float16 if input_spec.type == "tensor(float16)" else np.float32
        pixel_values = np.ascontiguousarray(normalise(channels_first(images)), dtype)
        return self._session.run(None, {input_spec.name: pixel_values})[0].transpose(
            0, 2, 3, 1
        )


def _load_transformer(
    model_class: str, path: str, device: str, trusted: bool, attention: str | None
):
    import torch
    import transformers

    processor = transformers.AutoImageProcessor.from_pretrained(
        path, trust_remote_code=trusted
    )
    model = getattr(transformers, model_class).from_pretrained(
        path,
        torch_dtype=torch.bfloat16,
        attn_implementation=attention,
        trust_remote_code=trusted,
    )
    return processor, model.to(device).eval()


@dataclass
class _TransformersEncoder:
    """Runs a Hugging Face checkpoint in bfloat16. Custom code requires ``trust_remote_code``."""

    path: str
    devices: Sequence[str] = ()
    trust_remote_code: bool = False
    attention: str | None = None

    model_class = "AutoModel"

    def load(self) -> str:
        self._device = get_task_device(self.devices)
        self._processor, self._network = _load_cached(
            _load_transformer,
            self.model_class,
            self.path,
            self._device,
            self.trust_remote_code,
            self.attention,
        )
        return self._device

    def _forward(self, inputs):
        import torch

        with torch.inference_mode():
            return self._network(**inputs.to(device=self._device, dtype=torch.bfloat16))

    @staticmethod
    def _to_numpy(tensor) -> np.ndarray:
        return tensor.cpu().float().numpy()


class NavitEncoder(_TransformersEncoder, PackingEncoder):
    """A native-resolution vision transformer whose image processor reports the patch grid size."""

    def patches(self, images: np.ndarray) -> np.ndarray:
        inputs = self._prepare(images)
        rows, cols = inputs["grid_sizes"][0].tolist()[-2:]
        return self._to_numpy(self._forward(inputs)).reshape(
            len(images), rows, cols, -1
        )

    def grid_size(self, height: int, width: int) -> tuple[int, int]:
        dummy_image = np.zeros((height, width, 3), np.uint8)
        return tuple(self._prepare([dummy_image])["grid_sizes"][0].tolist()[-2:])

    def packed_patches(
        self, images: Sequence[np.ndarray], grids: np.ndarray
    ) -> np.ndarray:
        return self._to_numpy(self._forward(self._prepare(images)))

    def _prepare(self, images: Sequence[np.ndarray]):
        chw_images = [image.transpose(2, 0, 1) for image in images]
        return self._processor(images=chw_images, merge_size=1, return_tensors="pt")


class ClipEncoder(_TransformersEncoder, TokenEncoder):
    """The vision tower of CLIP (Radford et al., 2021). Token 0 is the class token."""

    model_class = "CLIPVisionModel"

    def tokens(self, images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self._processor(
            images=list(images), input_data_format="channels_last", return_tensors="pt"
        )
        output = self._forward(inputs)
        return self._to_numpy(output.last_hidden_state), self._to_numpy(
            output.pooler_output
        )
