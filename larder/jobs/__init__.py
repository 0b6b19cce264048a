"""Jobs that write: extract and load a fetch run, load a lake day, build and test the models."""
