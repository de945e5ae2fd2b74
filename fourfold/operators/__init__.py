"""DataFrame operators: generic building blocks and the views of each dataset."""
