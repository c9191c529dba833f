"""The online shop's source tables and the four warehouse tables derived from them."""
