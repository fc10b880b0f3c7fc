"""DataFrame-to-DataFrame operators over distinct table rows; lazy, and never collecting rows."""
