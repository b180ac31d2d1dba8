"""Jobs that update, reorganise or export a warehouse after it is loaded."""
