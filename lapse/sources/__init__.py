"""Readers and writers: snapshot decoding, text exports, labelled sample files, stored panels."""
