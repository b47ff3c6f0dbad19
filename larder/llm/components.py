"""Connected components and saved steps, as the text operators use them."""

from larder.operators.components import connected_components, saved

__all__ = ["connected_components", "saved"]
