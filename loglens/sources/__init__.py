"""Inputs and outputs: line readers, table loaders and the tab-separated writer."""

from loglens.sources.lines import drop_hidden_files, once_per_line, read_lines, visible_lines

__all__ = ["drop_hidden_files", "once_per_line", "read_lines", "visible_lines"]
