"""Text corpus preprocessing for language model training. See the README in this directory."""
