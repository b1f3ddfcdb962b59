import sys

from linernotes.cli import main

if __name__ == "__main__":
    sys.exit(main())
