from knotwork.cli import main
from knotwork.llm import jobs

if __name__ == "__main__":
    main(of=jobs)
