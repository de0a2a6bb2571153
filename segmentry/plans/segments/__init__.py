"""Jobs that train and profile segments and monitor them for drift."""
