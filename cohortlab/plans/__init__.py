"""The jobs, as lazy DataFrame -> DataFrame functions."""
