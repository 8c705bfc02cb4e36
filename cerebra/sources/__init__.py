"""Readers and writers: table folders, uploaded files, ZIP archives, EDF, CSV sheets."""
